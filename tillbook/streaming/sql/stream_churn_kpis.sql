WITH state AS (
    FROM (FROM customers UNION ALL BY NAME FROM $customer_records WHERE defect IS NULL AND customer_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sent_at DESC NULLS LAST, record_id DESC) = 1
)
SELECT segment, count(*) AS customer_count, count(*) FILTER (is_active) AS active_customers,
    count(*) FILTER (NOT is_active) AS churned_customers, churned_customers * 100 / customer_count AS churn_rate_pct
FROM state
GROUP BY segment
