SELECT count(*) AS active_customers FROM customers WHERE is_active
