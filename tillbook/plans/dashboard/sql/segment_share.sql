SELECT *, round((revenue * 100 / nullif(sum(revenue) OVER slice, 0))::DECIMAL(38, 9))::BIGINT AS share_pct
FROM (
    SELECT region_filter, segment_filter, quarter_filter, segment, coalesce(sum(net), 0) AS revenue
    FROM $slice_lines GROUP BY ALL
)
WINDOW slice AS (PARTITION BY region_filter, segment_filter, quarter_filter)
