WITH buyer AS (
    SELECT count(*) AS n, max(order_date) - min(order_date) AS span
    FROM sales_orders WHERE status = 'completed' GROUP BY customer_id
), band(customer_type, fewest) AS (
    VALUES ('One-Time', 1), ('Occasional (2-4)', 2), ('Regular (5-9)', 5), ('Loyal (10+)', 10)
)
SELECT customer_type, count(*) AS customers, round(avg(n)::DECIMAL(38, 9), 1) AS avg_orders,
    round(avg(span)::DECIMAL(38, 9))::BIGINT AS avg_active_days,
    round((count(*) * 100 / (SELECT count(*) FROM buyer))::DECIMAL(38, 9), 2) AS pct_of_base
FROM buyer ASOF JOIN band ON n >= fewest
GROUP BY customer_type
