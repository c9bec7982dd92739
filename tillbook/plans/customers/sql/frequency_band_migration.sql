WITH buyer AS (
    SELECT count(*) FILTER (year(order_date) = 2023) AS earlier, count(*) FILTER (year(order_date) = 2024) AS later
    FROM sales_orders WHERE status = 'completed' GROUP BY customer_id HAVING earlier + later > 0
), band(label, fewest) AS (
    VALUES ('None', 0), ('One-Time', 1), ('Occasional (2-4)', 2), ('Regular (5-9)', 5), ('Loyal (10+)', 10)
)
SELECT was.label AS band_prior, became.label AS band_current, count(*) AS customer_count,
    count(*) * 100 / sum(count(*)) OVER (PARTITION BY was.label) AS pct_of_prior_band
FROM buyer ASOF JOIN band was ON earlier >= was.fewest ASOF JOIN band became ON later >= became.fewest
GROUP BY 1, 2
