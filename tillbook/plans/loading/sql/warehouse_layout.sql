SELECT 'customers' AS table_name, region AS slice_value, count(*) AS row_count, min(customer_id) AS min_id,
    max(customer_id) AS max_id, 2 * count(*) - count(is_active) - count(churn_dt) AS null_cells
FROM customers GROUP BY region
UNION ALL
SELECT 'sales_orders', strftime(order_date, '%Y-%m'), count(*), min(order_id), max(order_id), count(*) - count(status)
FROM sales_orders GROUP BY 2
UNION ALL
SELECT 'products', 'all', count(*), min(product_id), max(product_id), 0 FROM products HAVING count(*) > 0
UNION ALL
SELECT 'order_items', 'all', count(*), min(item_id), max(item_id), count(*) - count(discount_pct)
FROM order_items HAVING count(*) > 0
