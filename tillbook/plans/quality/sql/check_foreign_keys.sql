SELECT 'sales_orders' AS table_name, 'customer_id' AS column_name, 'foreign_key' AS rule,
    count(*) AS violations, count(DISTINCT customer_id) AS missing_ids
FROM sales_orders ANTI JOIN customers USING (customer_id)
UNION ALL
SELECT 'order_items', 'order_id', 'foreign_key', count(*), count(DISTINCT order_id)
FROM order_items ANTI JOIN sales_orders USING (order_id)
UNION ALL
SELECT 'order_items', 'product_id', 'foreign_key', count(*), count(DISTINCT product_id)
FROM order_items ANTI JOIN products USING (product_id)
UNION ALL
SELECT 'incoming_orders', 'customer_id', 'foreign_key', count(customer_id), count(DISTINCT customer_id)
FROM $order_records ANTI JOIN customers USING (customer_id) ANTI JOIN incoming_customers USING (customer_id)
UNION ALL
SELECT 'incoming_items', 'order_id', 'foreign_key', count(order_id), count(DISTINCT order_id)
FROM $line_records ANTI JOIN sales_orders USING (order_id) ANTI JOIN incoming_orders USING (order_id)
UNION ALL
SELECT 'incoming_items', 'product_id', 'foreign_key', count(product_id), count(DISTINCT product_id)
FROM $line_records ANTI JOIN products USING (product_id) ANTI JOIN incoming_products USING (product_id)
