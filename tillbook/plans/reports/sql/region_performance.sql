WITH sold AS (FROM $customer_lines WHERE year(order_date) = 2024)
SELECT region, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
    round(sum(net), 2) AS net_revenue, round(avg(net)::DECIMAL(38, 9), 2) AS avg_order_value,
    round((sum(net) * 100 / (SELECT nullif(sum(net), 0) FROM sold))::DECIMAL(38, 9), 2) AS revenue_share_pct
FROM sold
GROUP BY region
