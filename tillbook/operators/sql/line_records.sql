-- Incoming lines, once each, with their defect if they have one, and their exact value.
SELECT *, quantity::DECIMAL(28, 0) * unit_price * (100 - discount_pct) * 0.01 AS net
FROM (
    SELECT DISTINCT record_id, sent_at, item_id, order_id, product_id,
        CASE
            WHEN order_id IS NULL OR product_id IS NULL OR coalesce(raw.quantity = '' OR raw.unit_price = '', true)
                THEN 'missing'
            WHEN raw.quantity NOT SIMILAR TO '-?\d+' OR try_cast(raw.quantity AS INT) IS NULL
                OR raw.unit_price NOT SIMILAR TO '-?\d{1,8}(\.\d\d?)?'
                OR raw.discount_pct NOT SIMILAR TO '(-?\d{1,3}(\.\d\d?)?)?'
                THEN 'malformed'
        END AS defect,
        try_cast(raw.quantity AS INT) AS quantity,
        try_cast(raw.unit_price AS DECIMAL(10, 2)) AS unit_price,
        try_cast(CASE raw.discount_pct WHEN '' THEN '0' ELSE raw.discount_pct END AS DECIMAL(5, 2)) AS discount_pct
    FROM incoming_items raw
)
