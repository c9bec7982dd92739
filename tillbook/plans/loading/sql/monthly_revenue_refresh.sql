WITH correction AS (
    SELECT order_id, customer_id, order_date, status FROM $order_records SEMI JOIN sales_orders USING (order_id)
    WHERE defect IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, record_id DESC) = 1
), state AS (
    SELECT *, false AS afterwards FROM sales_orders
    UNION ALL SELECT *, true FROM correction
    UNION ALL SELECT *, true FROM sales_orders ANTI JOIN correction USING (order_id)
)
SELECT strftime(order_date, '%Y-%m') AS month, region, segment,
    count(DISTINCT order_id) FILTER (afterwards) AS total_orders,
    count(DISTINCT customer_id) FILTER (afterwards) AS unique_customers,
    sum(net) FILTER (afterwards) AS net_revenue,
    count(DISTINCT order_id) FILTER (NOT afterwards) AS orders_before,
    sum(net) FILTER (NOT afterwards) AS revenue_before
FROM state JOIN $valued_lines USING (order_id) JOIN customers USING (customer_id)
WHERE status = 'completed'
GROUP BY ALL
