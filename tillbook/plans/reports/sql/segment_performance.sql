WITH sold AS (
    FROM sales_orders JOIN customers USING (customer_id) LEFT JOIN $valued_lines USING (order_id)
    WHERE status = 'completed' AND year(order_date) = 2024
)
SELECT segment, count(DISTINCT customer_id) AS total_customers, count(DISTINCT order_id) AS total_orders,
    round(sum(net), 2) AS net_revenue, round(avg(net)::DECIMAL(38, 9), 2) AS avg_order_value,
    round((sum(net) * 100 / (SELECT nullif(sum(net), 0) FROM sold))::DECIMAL(38, 9), 2) AS revenue_share_pct
FROM sold
GROUP BY segment
