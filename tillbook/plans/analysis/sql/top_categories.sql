SELECT category, (row_number() OVER (ORDER BY net_revenue DESC, category))::INT AS chart_position,
    net_revenue, net_revenue / 100000 AS revenue_lakh
FROM (
    SELECT category, coalesce(sum(net_rounded), 0) AS net_revenue
    FROM $cleaned_lines WHERE year(order_date) = 2024 GROUP BY category
)
QUALIFY chart_position <= 5
