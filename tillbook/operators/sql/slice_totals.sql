-- Sales and the customer base of every slice.
WITH sales AS (
    SELECT region_filter, segment_filter, quarter_filter, sum(net) AS net, count(DISTINCT order_id) AS orders
    FROM $slice_lines GROUP BY ALL
), base AS (
    SELECT region_filter, segment_filter, quarter_filter,
        count(*) AS registered, count(*) FILTER (churn_dt <= closes) AS gone
    FROM $slice_customers WHERE registration_dt <= closes GROUP BY ALL
)
SELECT region_filter, segment_filter, quarter_filter, coalesce(net, 0) AS revenue, coalesce(orders, 0) AS order_count,
    coalesce(net, 0) / orders AS aov, coalesce(registered, 0) AS customer_count, gone * 100 / registered AS churn_pct
FROM $slices
LEFT JOIN sales USING (region_filter, segment_filter, quarter_filter)
LEFT JOIN base USING (region_filter, segment_filter, quarter_filter)
