WITH known AS (SELECT order_id FROM sales_orders UNION SELECT order_id FROM $order_records WHERE defect IS NULL),
winner AS (
    SELECT item_id, order_id, product_id, quantity, unit_price, discount_pct
    FROM $line_records SEMI JOIN products USING (product_id) SEMI JOIN known USING (order_id)
    WHERE defect IS NULL AND item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY sent_at DESC, record_id DESC) = 1
)
SELECT *, if(item_id IN (SELECT item_id FROM order_items), 'updated', 'inserted') AS change_type
FROM (FROM winner EXCEPT FROM order_items)
