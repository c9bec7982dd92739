SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'sales_orders', count(*) FROM sales_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
