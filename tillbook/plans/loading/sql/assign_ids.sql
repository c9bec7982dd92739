WITH numbered AS (SELECT order_id, row_number() OVER (ORDER BY order_date, order_id) AS n FROM sales_orders)
SELECT 'sales_orders' AS table_name, order_id AS old_id, n AS new_id, NULL AS new_order_id FROM numbered
UNION ALL
SELECT 'order_items', item_id, row_number() OVER (ORDER BY n NULLS LAST, item_id), n
FROM order_items LEFT JOIN numbered USING (order_id)
