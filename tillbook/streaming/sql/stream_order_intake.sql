SELECT order_id, customer_id, order_date, status, sent_at, count(*) OVER (PARTITION BY order_id) AS versions
FROM $order_records
WHERE defect IS NULL AND order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, record_id DESC) = 1
