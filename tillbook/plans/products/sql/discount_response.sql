SELECT category, count(*) AS line_count,
    if(count(DISTINCT discount_pct) > 1, regr_intercept(quantity, discount_pct), NULL) AS intercept,
    if(count(DISTINCT discount_pct) > 1, regr_slope(quantity, discount_pct), NULL) AS slope
FROM $product_lines
WHERE quantity > 0 AND unit_price > 0 AND discount_pct BETWEEN 0 AND 100
GROUP BY category
