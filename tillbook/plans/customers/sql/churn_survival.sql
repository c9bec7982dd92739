WITH life AS (
    SELECT segment, coalesce(year(churn_dt) <= 2024, false) AS gone,
        greatest(if(gone, churn_dt, DATE '2024-12-31') - registration_dt, 0) AS tenure
    FROM customers WHERE year(registration_dt) <= 2024
), step AS (
    SELECT segment, tenure_days, count(*) AS at_risk, count(*) FILTER (gone AND tenure = tenure_days) AS churned
    FROM (SELECT DISTINCT segment, tenure::INT AS tenure_days FROM life WHERE gone) JOIN life USING (segment)
    WHERE tenure >= tenure_days
    GROUP BY ALL
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY segment ORDER BY tenure_days) AS survival FROM step
