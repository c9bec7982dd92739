WITH kept AS (SELECT min(order_id) AS order_id FROM sales_orders GROUP BY customer_id, order_date)
SELECT 'customers' AS table_name, count(*) AS rows_in, 2 * count(*) - count(is_active) - count(churn_dt) AS null_cells,
    0 AS rows_removed, count(*) AS rows_out, 0 AS rows_stranded
FROM customers
UNION ALL SELECT 'products', count(*), 0, 0, count(*), 0 FROM products
UNION ALL
SELECT 'sales_orders', count(*), count(*) - count(status), count(*) - count(kept.order_id), count(kept.order_id), 0
FROM sales_orders LEFT JOIN kept USING (order_id)
UNION ALL
SELECT 'order_items', count(*), count(*) - count(discount_pct), count(*) FILTER (unit_price <= 0),
    count(*) FILTER (unit_price > 0), count(*) FILTER (unit_price > 0 AND kept.order_id IS NULL)
FROM order_items LEFT JOIN kept USING (order_id)
