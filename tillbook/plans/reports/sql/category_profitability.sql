WITH sold AS (
    SELECT *, quantity::DECIMAL(28, 0) * unit_price AS gross, quantity::DECIMAL(28, 0) * cost_price AS cost
    FROM $product_lines WHERE year(order_date) = 2024
)
SELECT category, count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS units_sold,
    round(sum(net), 2) AS net_revenue,
    round(sum(net - cost * (100 - discount_pct) * 0.01), 2) AS gross_profit,
    round((sum(gross - cost) * 100 / nullif(sum(gross), 0))::DECIMAL(38, 9), 2) AS margin_pct
FROM sold
GROUP BY category
ORDER BY net_revenue DESC NULLS LAST, category
LIMIT 10
