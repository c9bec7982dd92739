SELECT category,
    CASE
        WHEN discount_pct IS NULL THEN 'unknown'
        WHEN discount_pct < 0 OR discount_pct > 100 THEN 'invalid'
        WHEN discount_pct > 20 THEN 'high'
        WHEN discount_pct > 10 THEN 'medium'
        WHEN discount_pct > 0 THEN 'low'
        ELSE 'none'
    END AS discount_band,
    count(*) AS line_count, sum(quantity)::BIGINT AS units,
    sum(quantity::DECIMAL(28, 0) * unit_price) AS gross_revenue,
    sum(quantity::DECIMAL(28, 0) * unit_price * discount_pct * 0.01) AS discount_given,
    gross_revenue - discount_given - sum(quantity::DECIMAL(28, 0) * cost_price) AS profit
FROM $product_lines
WHERE year(order_date) = 2024
GROUP BY 1, 2
