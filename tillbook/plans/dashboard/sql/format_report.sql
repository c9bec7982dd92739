WITH groups AS (
    SELECT region, segment,
        coalesce(sum(net) FILTER (month BETWEEN '2023-04' AND '2024-03'), 0) AS revenue,
        nullif(sum(net) FILTER (month BETWEEN '2022-04' AND '2023-03'), 0) AS prior,
        count(DISTINCT order_id) FILTER (month BETWEEN '2023-04' AND '2024-03') AS orders,
        round(((revenue - prior) * 100 / prior)::DECIMAL(38, 9), 1) AS growth
    FROM $customer_lines GROUP BY region, segment HAVING orders > 0
)
SELECT region, segment,
    '₹' || round(revenue * 0.00001, 1) || 'L' AS lakh_label,
    '₹' || round(revenue * 0.001) || 'K' AS thousand_label,
    format('{:,}', orders) AS orders_label,
    '₹' || format('{:,}', round((revenue / orders)::DECIMAL(38, 9))::BIGINT) AS aov_label,
    if(growth < 0, '', '+') || growth || '%' AS growth_label,
    if(growth < 0, '▼ ', '▲ ') || abs(growth) || '% vs LY' AS card_label
FROM groups
