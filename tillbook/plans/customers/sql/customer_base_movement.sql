WITH life AS (
    SELECT segment, date_trunc('month', registration_dt) AS joins,
        if(churn_dt IS NULL, NULL, date_trunc('month', greatest(churn_dt, registration_dt))) AS leaves
    FROM customers
), calendar AS (
    SELECT unnest(generate_series(min(joins), max(coalesce(leaves, joins)), INTERVAL 1 MONTH)) AS start FROM life
)
SELECT segment, strftime(start, '%Y-%m') AS month,
    count(*) FILTER (joins < start) - count(*) FILTER (leaves < start) AS opening,
    count(*) FILTER (joins = start) AS joined, count(*) FILTER (leaves = start) AS churned,
    opening + joined - churned AS closing, churned * 100 / nullif(opening + joined, 0) AS churn_pct
FROM life, calendar
GROUP BY 1, 2
