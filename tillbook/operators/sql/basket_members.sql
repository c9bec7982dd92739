-- The distinct products of each completed order.
SELECT DISTINCT order_id, product_id FROM $booked_lines
