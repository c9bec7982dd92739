SELECT customer_id, 'order_before_registration' AS issue, count(*) AS order_count
FROM customers JOIN sales_orders USING (customer_id) WHERE order_date < registration_dt GROUP BY customer_id
UNION ALL
SELECT customer_id, 'order_after_churn', count(*)
FROM customers JOIN sales_orders USING (customer_id) WHERE order_date > churn_dt GROUP BY customer_id
UNION ALL SELECT customer_id, 'flag_missing', 0 FROM customers WHERE is_active IS NULL
UNION ALL SELECT customer_id, 'active_but_churned', 0 FROM customers WHERE is_active AND churn_dt IS NOT NULL
UNION ALL SELECT customer_id, 'inactive_without_date', 0 FROM customers WHERE NOT is_active AND churn_dt IS NULL
UNION ALL SELECT customer_id, 'churn_before_registration', 0 FROM customers WHERE churn_dt < registration_dt
