-- The headline KPIs for 2024. A percentage on an even tenth plus exactly 0.05 rounds down.
WITH sales AS (
    SELECT coalesce(sum(net_rounded) FILTER (year(order_date) = 2024), 0) AS revenue,
        coalesce(sum(net_rounded) FILTER (year(order_date) = 2023), 0) AS revenue_prior,
        count(DISTINCT order_id) FILTER (year(order_date) = 2024) AS order_count,
        count(DISTINCT order_id) FILTER (year(order_date) = 2023) AS order_count_prior
    FROM $cleaned_lines
), base AS (
    SELECT count(*) AS total_customers, count(*) FILTER (NOT is_active) AS churned_customers,
        count(*) FILTER (is_active) AS active_customers
    FROM customers
), rates AS (
    SELECT *, [round(pct - CASE WHEN abs(pct) % 0.2 = 0.05 THEN sign(pct) * 0.05 ELSE 0 END, 1) FOR pct IN [
        (revenue - revenue_prior) * 100 / nullif(revenue_prior, 0),
        (order_count - order_count_prior) * 100 / nullif(order_count_prior, 0),
        churned_customers * 100 / nullif(total_customers, 0)
    ]::DECIMAL(38, 9)[]] AS pcts
    FROM sales, base
)
SELECT revenue, revenue_prior, pcts[1] AS revenue_yoy_pct, order_count, order_count_prior, pcts[2] AS orders_yoy_pct,
    revenue / nullif(order_count, 0) AS aov,
    total_customers, churned_customers, active_customers, pcts[3] AS churn_rate_pct
FROM rates
