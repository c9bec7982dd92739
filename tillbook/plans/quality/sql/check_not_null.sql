WITH required(table_name, names) AS (VALUES
    ('incoming_customers', ['name', 'email', 'region', 'segment', 'registration_dt']),
    ('incoming_products', ['name', 'category', 'unit_price', 'cost_price']),
    ('incoming_orders', ['customer_id', 'order_date']),
    ('incoming_items', ['order_id', 'product_id', 'quantity', 'unit_price'])
)
SELECT table_name, column_name, 'not_null' AS rule, count(record_id) AS violations, min(record_id) AS first_record_id
FROM (SELECT table_name, unnest(names) AS column_name FROM required)
LEFT JOIN (FROM $feed_cells WHERE coalesce(text, '') = '') USING (table_name, column_name)
GROUP BY ALL
