WITH winner AS (
    SELECT order_id, customer_id, order_date, status FROM $order_records SEMI JOIN customers USING (customer_id)
    WHERE defect IS NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, record_id DESC) = 1
), changed AS (FROM winner EXCEPT FROM sales_orders)
SELECT *, if(order_id IN (SELECT order_id FROM sales_orders), 'updated', 'inserted') AS change_type FROM changed
UNION ALL SELECT *, 'unchanged' FROM sales_orders ANTI JOIN changed USING (order_id)
