-- The segment table of every filter choice.
WITH sales AS (
    SELECT region_filter, segment_filter, quarter_filter, segment, sum(net) AS net, count(DISTINCT order_id) AS orders
    FROM $slice_lines GROUP BY ALL
), base AS (
    SELECT region_filter, segment_filter, quarter_filter, segment,
        count(*) FILTER (registration_dt <= closes) AS customer_count,
        count(*) FILTER (registration_dt <= closes AND churn_dt <= closes) AS gone
    FROM $slice_customers GROUP BY ALL
)
SELECT region_filter, segment_filter, quarter_filter, segment, customer_count, coalesce(net, 0) AS revenue,
    round((revenue / orders)::DECIMAL(38, 9))::BIGINT AS aov, coalesce(orders, 0) AS order_count,
    round((gone * 100 / nullif(customer_count, 0))::DECIMAL(38, 9), 1) AS churn_pct,
    CASE WHEN churn_pct < 12 THEN 'low' WHEN churn_pct < 18 THEN 'medium' WHEN churn_pct >= 18 THEN 'high' END
        AS churn_band,
    round((revenue * 100 / nullif(sum(net) OVER slice, 0))::DECIMAL(38, 9))::BIGINT AS share_pct
FROM base LEFT JOIN sales USING (region_filter, segment_filter, quarter_filter, segment)
WINDOW slice AS (PARTITION BY region_filter, segment_filter, quarter_filter)
