SELECT customer_id, order_date, min(order_id) AS order_id, count(DISTINCT order_id) - 1 AS duplicates_removed
FROM $order_records
WHERE defect IS NULL AND order_id IS NOT NULL
GROUP BY customer_id, order_date
