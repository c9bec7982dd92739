SELECT region, category, product_id,
    (row_number() OVER (PARTITION BY region, category ORDER BY net_revenue DESC, product_id))::INT AS sales_rank,
    product_name, net_revenue, units, buyers
FROM (
    SELECT region, category, product_id, name AS product_name, coalesce(sum(net), 0) AS net_revenue,
        sum(quantity)::BIGINT AS units, count(DISTINCT customer_id) AS buyers
    FROM $customer_lines JOIN products USING (product_id) WHERE year(order_date) = 2024 GROUP BY ALL
)
QUALIFY sales_rank <= 10
