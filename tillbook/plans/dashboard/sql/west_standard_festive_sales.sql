SELECT item_id, order_id, customer_id, product_id, order_date, quantity, net AS net_revenue
FROM $customer_lines
WHERE month BETWEEN '2023-10' AND '2023-12' AND region = 'west' AND segment = 'standard'
