SELECT region_filter, segment_filter, quarter_filter, region, upper(region[:1]) || region[2:] AS region_label,
    round(sum(net) * 0.00001, 1) AS revenue_lakh
FROM $slice_lines
GROUP BY ALL
HAVING sum(net) > 0
