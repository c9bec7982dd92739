WITH contents AS (
    SELECT order_id, count(*) AS line_count, sum(net) AS net,
        list_sort(list(concat(product_id, ' ', quantity, ' ', unit_price, ' ', discount_pct))) AS content
    FROM $valued_lines GROUP BY order_id
), compared AS (
    SELECT *,
        min(order_id) OVER (PARTITION BY customer_id, order_date) AS kept_order_id,
        min(if(content IS NULL, NULL, order_id)) OVER (PARTITION BY customer_id, order_date, content) AS first_alike
    FROM sales_orders LEFT JOIN contents USING (order_id)
)
SELECT order_id, customer_id, order_date, kept_order_id,
    CASE WHEN content IS NULL THEN 'empty' WHEN first_alike < order_id THEN 'reentered' ELSE 'separate' END AS verdict,
    nullif(first_alike, order_id) AS copy_of, coalesce(line_count, 0) AS line_count, coalesce(net, 0) AS net_revenue
FROM compared
WHERE order_id > kept_order_id
