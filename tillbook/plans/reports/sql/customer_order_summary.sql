SELECT customer_id, count(*) AS order_count, min(order_date) AS first_order, max(order_date) AS last_order,
    (last_order - first_order)::INT AS active_days
FROM sales_orders
WHERE status = 'completed'
GROUP BY customer_id
