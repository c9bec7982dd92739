SELECT item_id, order_id, customer_id, product_id, order_date, quantity, net AS net_revenue
FROM $customer_lines
WHERE month BETWEEN '2023-04' AND '2024-03'
