WITH measured_customers AS (
    SELECT *, length(name) > 100 OR length(email) > 150 OR length(region) > 20 OR length(segment) > 20 AS too_long
    FROM customers
), judged_customers AS (
    SELECT customer_id, CASE
        WHEN too_long THEN 'too_long'
        WHEN customer_id > min(customer_id) OVER (PARTITION BY email, too_long) THEN 'duplicate_email'
    END AS reason
    FROM measured_customers
), judged_products AS (
    SELECT product_id, if(length(name) > 150 OR length(category) > 50, 'too_long', NULL) AS reason FROM products
), judged_orders AS (
    SELECT order_id, CASE
        WHEN length(status) > 20 THEN 'too_long'
        WHEN c.customer_id IS NULL THEN 'orphan'
        WHEN c.reason IS NOT NULL THEN 'parent_rejected'
    END AS reason
    FROM sales_orders LEFT JOIN judged_customers c USING (customer_id)
), judged_lines AS (
    SELECT item_id, CASE
        WHEN o.order_id IS NULL OR p.product_id IS NULL THEN 'orphan'
        WHEN coalesce(o.reason, p.reason) IS NOT NULL THEN 'parent_rejected'
    END AS reason
    FROM order_items LEFT JOIN judged_orders o USING (order_id) LEFT JOIN judged_products p USING (product_id)
)
FROM (
    SELECT 'customers' AS table_name, customer_id AS row_id, reason FROM judged_customers
    UNION ALL SELECT 'products', * FROM judged_products
    UNION ALL SELECT 'sales_orders', * FROM judged_orders
    UNION ALL SELECT 'order_items', * FROM judged_lines
)
WHERE reason IS NOT NULL
