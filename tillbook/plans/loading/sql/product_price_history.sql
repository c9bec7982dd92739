WITH version AS (
    SELECT product_id, category, unit_price, cost_price, NULL::TIMESTAMP AS valid_from FROM products
    UNION ALL
    SELECT product_id, category, unit_price, cost_price, sent_at FROM $product_records
    WHERE defect IS NULL AND product_id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY product_id, sent_at)
), changed AS (
    FROM version
    QUALIFY (category, unit_price, cost_price) IS DISTINCT FROM
        lag((category, unit_price, cost_price)) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, (row_number() OVER life)::INT AS version_no, category, unit_price, cost_price, valid_from,
    lead(valid_from) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM changed
WINDOW life AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
