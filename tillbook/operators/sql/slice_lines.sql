-- Each slice with its customers' completed lines in its period.
SELECT * FROM $slice_customers JOIN $booked_lines USING (customer_id) WHERE order_date BETWEEN opens AND closes
