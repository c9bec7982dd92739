SELECT segment, (row_number() OVER (ORDER BY revenue, segment))::INT AS chart_position,
    revenue, revenue / 100000 AS revenue_lakh
FROM (
    SELECT segment, coalesce(sum(net_rounded), 0) AS revenue
    FROM $cleaned_lines WHERE year(order_date) = 2024 GROUP BY segment
)
