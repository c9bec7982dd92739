WITH sales AS (
    SELECT region_filter, segment_filter, (month(order_date) + 8) % 12 + 1 AS fiscal_month,
        sum(net) FILTER (month BETWEEN '2023-04' AND '2024-03') AS this_year,
        sum(net) FILTER (month BETWEEN '2022-04' AND '2023-03') AS last_year
    FROM $slice_customers JOIN $booked_lines USING (customer_id)
    WHERE quarter_filter = 'all'
    GROUP BY ALL
)
SELECT region_filter, segment_filter, fiscal_month::INT AS fiscal_month,
    strftime(opens + to_months(fiscal_month::INT - 1), '%b') AS month_name,
    coalesce(this_year, 0) / 1000 AS current_k, coalesce(last_year, 0) / 1000 AS prior_k
FROM $slices CROSS JOIN range(1, 13) months(fiscal_month)
LEFT JOIN sales USING (region_filter, segment_filter, fiscal_month)
WHERE quarter_filter = 'all'
