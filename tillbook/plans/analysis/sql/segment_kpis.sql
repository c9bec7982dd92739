WITH segments AS (
    SELECT segment, coalesce(sum(net_rounded), 0) AS revenue,
        count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
    FROM $cleaned_lines WHERE year(order_date) = 2024 GROUP BY segment
), quotients AS (
    SELECT *, [revenue / order_count, revenue * 100 / nullif(sum(revenue) OVER (), 0)]::DECIMAL(38, 9)[] AS exact
    FROM segments
), ties_to_even AS (
    SELECT *, [round(x - if(abs(x) % 0.02 = 0.005, sign(x) * 0.005, 0), 2) FOR x IN exact] AS rounded FROM quotients
)
SELECT segment, revenue, order_count, customer_count, rounded[1] AS aov, rounded[2] AS rev_share,
    revenue / 100000 AS revenue_lakh, (row_number() OVER (ORDER BY revenue, segment))::INT AS chart_position
FROM ties_to_even
