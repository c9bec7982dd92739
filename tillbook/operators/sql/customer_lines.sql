-- The lines of completed orders of known customers.
SELECT line.*, region, segment FROM $booked_lines line JOIN customers USING (customer_id)
