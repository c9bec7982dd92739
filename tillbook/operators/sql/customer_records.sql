-- Incoming customers, once each, with their defect if they have one.
SELECT DISTINCT record_id, sent_at, customer_id, name, email, region, segment,
    CASE
        WHEN coalesce(list_contains([name, email, region, segment, raw.registration_dt], ''), false)
            OR (name || email || region || segment || raw.registration_dt) IS NULL THEN 'missing'
        WHEN length(name) > 100 OR length(email) > 150 OR length(region) > 20 OR length(segment) > 20
            OR raw.registration_dt NOT SIMILAR TO '[1-9]\d{3}-\d\d-\d\d'
                OR try_cast(raw.registration_dt AS DATE) IS NULL
            OR raw.is_active NOT IN ('', 'true', 'false', '1', '0')
            OR raw.churn_dt <> '' AND (raw.churn_dt NOT SIMILAR TO '[1-9]\d{3}-\d\d-\d\d'
                OR try_cast(raw.churn_dt AS DATE) IS NULL)
            THEN 'malformed'
    END AS defect,
    try_cast(raw.registration_dt AS DATE) AS registration_dt,
    raw.is_active IN ('', 'true', '1') AS is_active,
    try_cast(raw.churn_dt AS DATE) AS churn_dt
FROM incoming_customers raw
