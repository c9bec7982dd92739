-- The lines of completed orders for known products.
SELECT line.*, category, cost_price FROM $booked_lines line JOIN products USING (product_id)
