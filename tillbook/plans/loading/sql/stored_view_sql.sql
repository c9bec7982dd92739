WITH correction AS (
    SELECT order_id, customer_id, order_date, status FROM $order_records SEMI JOIN sales_orders USING (order_id)
    WHERE defect IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, record_id DESC) = 1
), state AS (
    SELECT *, 'before' AS view_state FROM sales_orders
    UNION ALL SELECT *, 'after' FROM correction
    UNION ALL SELECT *, 'after' FROM sales_orders ANTI JOIN correction USING (order_id)
)
SELECT view_state, month(order_date)::INT AS month_num,
    sum(if(year(order_date) = 2024, net, 0)) AS rev_fy24,
    sum(if(year(order_date) = 2023, net, 0)) AS rev_fy23,
    round(((rev_fy24 - rev_fy23) * 100 / nullif(rev_fy23, 0))::DECIMAL(38, 9), 2) AS yoy_growth_pct
FROM state JOIN $valued_lines USING (order_id) JOIN customers USING (customer_id)
WHERE status = 'completed'
GROUP BY 1, 2
