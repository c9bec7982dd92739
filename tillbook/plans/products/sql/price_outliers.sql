WITH priced AS (FROM order_items WHERE unit_price > 0),
usual AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_id
)
SELECT item_id, product_id, unit_price, median_price, if(unit_price > median_price, 'high', 'low') AS kind
FROM priced JOIN usual USING (product_id)
WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price
