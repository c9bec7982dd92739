SELECT region_filter, segment_filter, quarter_filter, category,
    (row_number() OVER (PARTITION BY region_filter, segment_filter, quarter_filter ORDER BY net DESC, category))::INT
        AS chart_position,
    round(net * 0.00001, 1) AS revenue_lakh
FROM (
    SELECT region_filter, segment_filter, quarter_filter, category, coalesce(sum(net), 0) AS net
    FROM $slice_lines JOIN products USING (product_id) GROUP BY ALL
)
QUALIFY chart_position <= 5
