WITH price AS (FROM $product_records WHERE defect IS NULL)
SELECT line.record_id, line.product_id, line.unit_price, coalesce(price.unit_price, products.unit_price) AS list_price,
    price.record_id AS price_record_id, (line.unit_price - list_price)::DECIMAL(38, 2) AS price_gap
FROM $line_records line
LEFT JOIN products USING (product_id)
LEFT JOIN price ON price.product_id = line.product_id AND price.sent_at <= line.sent_at
WHERE line.defect IS NULL
QUALIFY row_number() OVER (PARTITION BY line.record_id ORDER BY price.sent_at DESC, price.record_id DESC) = 1
