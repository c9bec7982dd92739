WITH base AS (SELECT count(*) AS total_base FROM customers WHERE registration_dt < DATE '2025-01-01')
SELECT 2024 AS churn_year, quarter(churn_dt)::INT AS churn_quarter, count(*) AS churned_customers, total_base,
    round((count(*) * 100 / nullif(total_base, 0))::DECIMAL(38, 9), 2) AS churn_rate_pct
FROM customers, base
WHERE year(churn_dt) = 2024
GROUP BY churn_quarter, total_base
