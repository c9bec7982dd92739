SELECT date_trunc('hour', sent_at) AS hour_start, sum(copies)::BIGINT AS deliveries, count(*) AS records,
    count(defect) AS unsound, count(*) FILTER (defect IS NULL AND unit_price <= 0) AS invalid_prices,
    coalesce(sum(net) FILTER (defect IS NULL AND unit_price > 0), 0) AS net_value
FROM $line_records JOIN (SELECT record_id, count(*) AS copies FROM incoming_items GROUP BY record_id) USING (record_id)
GROUP BY 1
