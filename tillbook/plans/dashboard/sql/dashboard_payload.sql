WITH choice AS (SELECT DISTINCT region_filter FROM $slices),
member AS (FROM $slice_customers WHERE segment_filter = 'all' AND quarter_filter = 'all'),
sold AS (
    SELECT *, date_diff('month', opens, order_date) AS month_no FROM member JOIN $booked_lines USING (customer_id)
),
this_year AS (FROM sold WHERE month_no BETWEEN 0 AND 11),
months AS (
    SELECT region_filter, list(thousands ORDER BY month_no) AS series
    FROM (
        SELECT region_filter, month_no, round(coalesce(sum(net), 0) * 0.001)::BIGINT AS thousands
        FROM choice CROSS JOIN range(-12, 12) axis(month_no) LEFT JOIN sold USING (region_filter, month_no) GROUP BY ALL
    ) GROUP BY ALL
), regions AS (
    SELECT region_filter, list(lakh ORDER BY place) AS region_lakh
    FROM (
        SELECT region_filter, place, round(coalesce(sum(net), 0) * 0.00001, 1) AS lakh
        FROM choice CROSS JOIN (VALUES (1, 'north'), (2, 'south'), (3, 'east'), (4, 'west')) axis(place, region)
        LEFT JOIN this_year USING (region_filter, region) GROUP BY ALL
    ) GROUP BY ALL
), segments AS (
    SELECT region_filter,
        list(round(coalesce(part * 100 / whole, 0)::DECIMAL(38, 9))::BIGINT ORDER BY place) AS segment_pct
    FROM (
        SELECT region_filter, place, sum(net) AS part
        FROM choice CROSS JOIN (VALUES (1, 'premium'), (2, 'standard'), (3, 'basic')) axis(place, segment)
        LEFT JOIN this_year USING (region_filter, segment) GROUP BY ALL
    ) LEFT JOIN (SELECT region_filter, nullif(sum(net), 0) AS whole FROM this_year GROUP BY ALL) USING (region_filter)
    GROUP BY ALL
), churn AS (
    SELECT region_filter, list(round(coalesce(gone * 100 / base, 0)::DECIMAL(38, 9), 1) ORDER BY place) AS churn_pct
    FROM (
        SELECT region_filter, place, count(*) FILTER (date_diff('quarter', opens, churn_dt) = place) AS gone,
            nullif(count(*) FILTER (registration_dt <= closes), 0) AS base
        FROM choice CROSS JOIN range(4) axis(place) LEFT JOIN member USING (region_filter) GROUP BY ALL
    ) GROUP BY ALL
), leaders AS (
    SELECT region_filter, list(category ORDER BY net DESC, category)[:5] AS names,
        list(round(net * 0.00001, 1) ORDER BY net DESC, category)[:5] AS lakhs
    FROM (
        SELECT region_filter, category, coalesce(sum(net), 0) AS net
        FROM this_year JOIN products USING (product_id) GROUP BY ALL
    ) GROUP BY region_filter
)
SELECT region_filter, series[13:] AS rev_current, series[:12] AS rev_prior, region_lakh, segment_pct, churn_pct,
    coalesce(names, []) AS categories, coalesce(lakhs, []) AS category_lakh
FROM months JOIN regions USING (region_filter) JOIN segments USING (region_filter) JOIN churn USING (region_filter)
LEFT JOIN leaders USING (region_filter)
