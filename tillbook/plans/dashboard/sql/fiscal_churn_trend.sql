WITH counts AS (
    SELECT region_filter, segment_filter, quarter_filter[2]::INT AS fiscal_quarter,
        count(*) FILTER (churn_dt BETWEEN opens AND closes) AS churned,
        count(*) FILTER (registration_dt <= DATE '2024-03-31') AS total_base
    FROM $slices LEFT JOIN $slice_customers USING (region_filter, segment_filter, quarter_filter, opens, closes)
    WHERE quarter_filter <> 'all'
    GROUP BY ALL
)
SELECT *, round(if(churned = 0, 0, churned * 100 / nullif(total_base, 0))::DECIMAL(38, 9), 1) AS churn_rate_pct
FROM counts
