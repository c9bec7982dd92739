-- Incoming products, once each, with their defect if they have one.
SELECT DISTINCT record_id, sent_at, product_id, name, category,
    CASE
        WHEN coalesce(name = '' OR category = '' OR raw.unit_price = '' OR raw.cost_price = '', true) THEN 'missing'
        WHEN length(name) > 150 OR length(category) > 50
            OR raw.unit_price NOT SIMILAR TO '-?\d{1,8}(\.\d\d?)?'
            OR raw.cost_price NOT SIMILAR TO '-?\d{1,8}(\.\d\d?)?' THEN 'malformed'
    END AS defect,
    try_cast(raw.unit_price AS DECIMAL(10, 2)) AS unit_price,
    try_cast(raw.cost_price AS DECIMAL(10, 2)) AS cost_price
FROM incoming_products raw
