-- Positively priced lines of each customer's first order of a day, with known product and customer.
SELECT line.*, customer_id, order_date, status, region, segment, category, products.unit_price AS list_price, cost_price
FROM (FROM sales_orders QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY order_id) = 1)
JOIN $valued_lines line USING (order_id)
JOIN products USING (product_id)
JOIN customers USING (customer_id)
WHERE line.unit_price > 0
