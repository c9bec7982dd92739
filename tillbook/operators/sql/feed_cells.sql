-- Every value of every incoming record as text, once per record.
SELECT DISTINCT table_name, record_id, column_name, text
FROM (
    SELECT 'incoming_customers' AS table_name, record_id, COLUMNS(* EXCLUDE (record_id))::TEXT FROM incoming_customers
    UNION ALL BY NAME
    SELECT 'incoming_products' AS table_name, record_id, COLUMNS(* EXCLUDE (record_id))::TEXT FROM incoming_products
    UNION ALL BY NAME
    SELECT 'incoming_orders' AS table_name, record_id, COLUMNS(* EXCLUDE (record_id))::TEXT FROM incoming_orders
    UNION ALL BY NAME
    SELECT 'incoming_items' AS table_name, record_id, COLUMNS(* EXCLUDE (record_id))::TEXT FROM incoming_items
) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (table_name, record_id))))
