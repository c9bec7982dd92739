-- The lines of completed orders.
SELECT line.*, customer_id, order_date, strftime(order_date, '%Y-%m') AS month
FROM $valued_lines line JOIN sales_orders USING (order_id)
WHERE status = 'completed'
