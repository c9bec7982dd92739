SELECT line.record_id AS line_record_id, sale.record_id AS order_record_id, order_id, customer_id, order_date, status,
    net AS net_revenue
FROM $line_records line JOIN $order_records sale USING (order_id)
WHERE line.defect IS NULL AND sale.defect IS NULL
    AND line.sent_at BETWEEN sale.sent_at - INTERVAL 1 HOUR AND sale.sent_at + INTERVAL 1 HOUR
