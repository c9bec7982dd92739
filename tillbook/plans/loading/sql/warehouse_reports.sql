WITH year_orders AS (
    FROM sales_orders JOIN customers USING (customer_id) WHERE status = 'completed' AND year(order_date) = 2024
), members AS (
    SELECT 'region' AS report, region AS group_value, order_id, net FROM year_orders JOIN $valued_lines USING (order_id)
    UNION ALL SELECT 'segment', segment, order_id, net FROM year_orders LEFT JOIN $valued_lines USING (order_id)
    UNION ALL SELECT 'category', category, order_id, net FROM $product_lines WHERE year(order_date) = 2024
), totals AS (
    SELECT report, group_value, count(DISTINCT order_id) AS total_orders, round(sum(net), 2) AS net_revenue
    FROM members GROUP BY ALL
)
SELECT report, group_value,
    (row_number() OVER (PARTITION BY report ORDER BY net_revenue DESC NULLS LAST, group_value))::INT AS report_position,
    total_orders, net_revenue
FROM totals
QUALIFY report <> 'category' OR report_position <= 10
