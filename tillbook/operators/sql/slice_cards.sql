-- The five cards of every filter choice.
WITH years(back) AS (VALUES (0), (1)),
sales AS (
    SELECT region_filter, segment_filter, quarter_filter, back, sum(net) AS net, count(DISTINCT order_id) AS orders
    FROM $slice_customers JOIN $booked_lines USING (customer_id), years
    WHERE order_date BETWEEN opens - to_years(back) AND closes - to_years(back)
    GROUP BY ALL
), base AS (
    SELECT region_filter, segment_filter, quarter_filter, back,
        count(*) AS registered, count(*) FILTER (churn_dt <= closes - to_years(back)) AS gone
    FROM $slice_customers, years
    WHERE registration_dt <= closes - to_years(back)
    GROUP BY ALL
), readings AS (
    SELECT region_filter, segment_filter, quarter_filter, back,
        unnest(['revenue', 'orders', 'aov', 'churn', 'active_customers']) AS kpi,
        unnest([coalesce(net, 0)::DOUBLE, coalesce(orders, 0), coalesce(net, 0) / orders,
            gone * 100 / registered, coalesce(registered - gone, 0)]) AS reading
    FROM $slices CROSS JOIN years
    LEFT JOIN sales USING (region_filter, segment_filter, quarter_filter, back)
    LEFT JOIN base USING (region_filter, segment_filter, quarter_filter, back)
), cards AS (
    SELECT region_filter, segment_filter, quarter_filter, kpi,
        max(reading) FILTER (back = 0) AS current_value, max(reading) FILTER (back = 1) AS prior_value
    FROM readings GROUP BY ALL
)
SELECT *,
    round(((current_value - prior_value) / if(kpi = 'churn', 1, nullif(prior_value, 0) / 100))::DECIMAL(38, 9), 1)
        AS delta,
    ['down', 'flat', 'up'][sign(delta) + 2] AS direction
FROM cards
