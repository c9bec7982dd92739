WITH winner AS (
    SELECT * EXCLUDE (record_id, sent_at, defect) FROM $customer_records
    WHERE defect IS NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sent_at DESC, record_id DESC) = 1
), changed AS (FROM winner EXCEPT FROM customers)
SELECT *, count(*) OVER (PARTITION BY email) > 1 AS email_shared
FROM (
    SELECT *, if(customer_id IN (SELECT customer_id FROM customers), 'updated', 'inserted') AS change_type FROM changed
    UNION ALL SELECT *, 'unchanged' FROM customers ANTI JOIN changed USING (customer_id)
)
