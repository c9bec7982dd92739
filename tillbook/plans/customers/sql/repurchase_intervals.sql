WITH gaps AS (
    SELECT segment, customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM sales_orders JOIN customers USING (customer_id) WHERE status = 'completed'
)
SELECT segment, count(DISTINCT customer_id) AS repeat_customers, count(*) AS gap_count, avg(gap) AS mean_days,
    list(gap ORDER BY gap)[(count(*) + 1) // 2]::INT AS median_days,
    list(gap ORDER BY gap)[(9 * count(*) + 9) // 10]::INT AS p90_days
FROM gaps
WHERE gap > 0
GROUP BY segment
