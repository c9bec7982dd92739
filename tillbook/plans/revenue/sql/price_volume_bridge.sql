WITH product AS (
    SELECT category,
        sum(if(year(order_date) = 2023, quantity, 0)) AS u0, sum(if(year(order_date) = 2024, quantity, 0)) AS u1,
        sum(if(year(order_date) = 2023, net, 0)) AS r0, sum(if(year(order_date) = 2024, net, 0)) AS r1,
        u0 > 0 AND u1 > 0 AS continued,
        if(continued, round(((u1 - u0) * (r0 * 1000000)::HUGEINT // u0)::DECIMAL(38, 0) * 0.000001, 2), 0) AS volume
    FROM $product_lines
    WHERE discount_pct IS NOT NULL AND year(order_date) IN (2023, 2024)
    GROUP BY category, product_id
)
SELECT category, sum(r0) AS revenue_prior, sum(volume) AS volume_effect,
    sum(if(continued, r1 - r0 - volume, 0)) AS price_effect,
    sum(if(continued, 0, r1 - r0)) AS assortment_effect, sum(r1) AS revenue_current
FROM product
GROUP BY category
