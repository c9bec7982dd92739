SELECT quarter(churn_dt)::INT AS churn_quarter, count(*) AS churned,
    count(*) * 100 / (SELECT count(*) FROM customers) AS churn_rate_pct
FROM customers
WHERE churn_dt IS NOT NULL
GROUP BY 1
