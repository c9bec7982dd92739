WITH member AS (
    SELECT *, strftime(registration_dt, '%Y-%m') AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customers
)
SELECT cohort_month, date_diff('month', registration_dt, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS buyers, buyers * 100 / cohort_size AS retention_pct
FROM member JOIN sales_orders USING (customer_id)
WHERE status = 'completed' AND months_since >= 0
GROUP BY 1, 2, 3
