WITH filled AS (
    SELECT 'customers' AS table_name, count(*) AS size, count(COLUMNS(*)) FROM customers
    UNION ALL BY NAME SELECT 'products' AS table_name, count(*) AS size, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME SELECT 'sales_orders' AS table_name, count(*) AS size, count(COLUMNS(*)) FROM sales_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, count(*) AS size, count(COLUMNS(*)) FROM order_items
    UNION ALL BY NAME
    SELECT 'incoming_customers' AS table_name, count(*) AS size, count(COLUMNS(*)) FROM incoming_customers
    UNION ALL BY NAME
    SELECT 'incoming_products' AS table_name, count(*) AS size, count(COLUMNS(*)) FROM incoming_products
    UNION ALL BY NAME SELECT 'incoming_orders' AS table_name, count(*) AS size, count(COLUMNS(*)) FROM incoming_orders
    UNION ALL BY NAME SELECT 'incoming_items' AS table_name, count(*) AS size, count(COLUMNS(*)) FROM incoming_items
)
SELECT table_name, column_name, size - present AS null_count, size AS row_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, size)) INTO NAME column_name VALUE present)
WHERE present < size
