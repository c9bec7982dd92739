WITH pooled(column_name, text) AS (
    SELECT 'customer_id', customer_id::TEXT FROM customers
    UNION ALL SELECT 'email', email FROM customers
    UNION ALL SELECT 'product_id', product_id::TEXT FROM products
    UNION ALL SELECT 'order_id', order_id::TEXT FROM sales_orders
    UNION ALL SELECT 'item_id', item_id::TEXT FROM order_items
    UNION ALL SELECT 'customer_id', customer_id::TEXT FROM $customer_records
    UNION ALL SELECT 'email', email FROM $customer_records
    UNION ALL SELECT 'product_id', product_id::TEXT FROM $product_records
    UNION ALL SELECT 'order_id', order_id::TEXT FROM $order_records
    UNION ALL SELECT 'item_id', item_id::TEXT FROM $line_records
), declared(table_name, column_name) AS (VALUES
    ('customers', 'customer_id'), ('customers', 'email'), ('products', 'product_id'),
    ('sales_orders', 'order_id'), ('order_items', 'item_id')
)
SELECT table_name, column_name, 'unique' AS rule,
    coalesce(sum(uses - 1), 0)::BIGINT AS violations, count(*) FILTER (uses > 1) AS clashing_values
FROM declared
LEFT JOIN (SELECT column_name, text, count(*) AS uses FROM pooled WHERE text <> '' GROUP BY ALL) USING (column_name)
GROUP BY ALL
