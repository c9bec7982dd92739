WITH declared(table_name, column_name, rule, form) AS (VALUES
    ('incoming_customers', 'name', 'length', '(?s).{1,100}'),
    ('incoming_customers', 'email', 'length', '(?s).{1,150}'),
    ('incoming_customers', 'region', 'length', '(?s).{1,20}'),
    ('incoming_customers', 'segment', 'length', '(?s).{1,20}'),
    ('incoming_customers', 'registration_dt', 'type', '[1-9]\d{3}-\d\d-\d\d'),
    ('incoming_customers', 'is_active', 'type', 'true|false|1|0'),
    ('incoming_customers', 'churn_dt', 'type', '[1-9]\d{3}-\d\d-\d\d'),
    ('incoming_products', 'name', 'length', '(?s).{1,150}'),
    ('incoming_products', 'category', 'length', '(?s).{1,50}'),
    ('incoming_products', 'unit_price', 'type', '-?\d{1,8}(\.\d\d?)?'),
    ('incoming_products', 'cost_price', 'type', '-?\d{1,8}(\.\d\d?)?'),
    ('incoming_orders', 'order_date', 'type', '[1-9]\d{3}-\d\d-\d\d'),
    ('incoming_orders', 'status', 'length', '(?s).{1,20}'),
    ('incoming_items', 'quantity', 'type', '-?\d+'),
    ('incoming_items', 'unit_price', 'type', '-?\d{1,8}(\.\d\d?)?'),
    ('incoming_items', 'discount_pct', 'type', '-?\d{1,3}(\.\d\d?)?'),
    ('incoming_customers', 'region', 'value_set', 'north|south|east|west'),
    ('incoming_customers', 'segment', 'value_set', 'premium|standard|basic'),
    ('incoming_orders', 'status', 'value_set', 'completed|cancelled|returned'),
    ('customers', 'region', 'value_set', 'north|south|east|west'),
    ('customers', 'segment', 'value_set', 'premium|standard|basic'),
    ('sales_orders', 'status', 'value_set', 'completed|cancelled|returned')
), stated AS (
    SELECT table_name, column_name, text FROM $feed_cells WHERE text <> ''
    UNION ALL SELECT 'customers', 'region', region FROM customers
    UNION ALL SELECT 'customers', 'segment', segment FROM customers
    UNION ALL SELECT 'sales_orders', 'status', status FROM sales_orders
)
SELECT table_name, column_name, rule, count(text) FILTER (
    NOT regexp_full_match(text, form)
    OR column_name IN ('registration_dt', 'churn_dt', 'order_date') AND try_cast(text AS DATE) IS NULL
    OR column_name = 'quantity' AND try_cast(text AS INT) IS NULL
) AS violations
FROM declared LEFT JOIN stated USING (table_name, column_name)
GROUP BY ALL
