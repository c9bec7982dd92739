WITH bought AS (FROM sales_orders WHERE status = 'completed'),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS report_date FROM bought
)
SELECT report_date,
    count(DISTINCT customer_id) FILTER (order_date = report_date) AS buyers_1d,
    count(DISTINCT customer_id) FILTER (order_date > report_date - 30) AS buyers_30d,
    count(DISTINCT customer_id) AS buyers_365d
FROM calendar LEFT JOIN bought ON order_date <= report_date AND order_date > report_date - 365
GROUP BY report_date
