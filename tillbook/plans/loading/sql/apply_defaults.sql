WITH stated AS (
    SELECT table_name, record_id, column_name, text,
        CASE
            WHEN text = '' THEN 'default'
            WHEN text IS NULL THEN 'explicit_null'
            WHEN column_name = 'is_active' AND text IN ('true', 'false', '1', '0')
                OR column_name = 'status' AND length(text) <= 20
                OR column_name = 'discount_pct' AND regexp_full_match(text, '-?\d{1,3}(\.\d\d?)?') THEN 'given'
            ELSE 'malformed'
        END AS origin,
        if(origin IN ('default', 'given'), column_name, NULL) AS fills
    FROM $feed_cells
    WHERE table_name || '.' || column_name
        IN ('incoming_customers.is_active', 'incoming_orders.status', 'incoming_items.discount_pct')
)
SELECT table_name, record_id, origin,
    if(fills = 'is_active', text IN ('', 'true', '1'), NULL) AS is_active,
    if(fills = 'status', if(text = '', 'completed', text), NULL) AS status,
    if(fills = 'discount_pct', if(text = '', '0', text), NULL)::DECIMAL(5, 2) AS discount_pct
FROM stated
