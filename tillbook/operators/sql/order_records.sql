-- Incoming orders, once each, with their defect if they have one.
SELECT DISTINCT record_id, sent_at, order_id, customer_id,
    CASE
        WHEN customer_id IS NULL OR coalesce(raw.order_date, '') = '' THEN 'missing'
        WHEN raw.order_date NOT SIMILAR TO '[1-9]\d{3}-\d\d-\d\d' OR try_cast(raw.order_date AS DATE) IS NULL
            OR length(raw.status) > 20 THEN 'malformed'
    END AS defect,
    try_cast(raw.order_date AS DATE) AS order_date,
    CASE raw.status WHEN '' THEN 'completed' ELSE raw.status END AS status
FROM incoming_orders raw
