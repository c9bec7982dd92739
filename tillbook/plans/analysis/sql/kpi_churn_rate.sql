SELECT churned_customers, total_customers, churn_rate_pct FROM $headline
