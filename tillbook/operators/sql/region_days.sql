-- Each region's revenue on every day from the first sale to the last.
WITH sold AS $customer_lines,
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM sold
)
SELECT region, order_date AS report_date, coalesce(sum(net), 0) AS revenue
FROM (SELECT DISTINCT region FROM sold) CROSS JOIN calendar LEFT JOIN sold USING (region, order_date)
GROUP BY ALL
