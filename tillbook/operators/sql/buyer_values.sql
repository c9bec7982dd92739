-- Recency, frequency and spend of every buyer at the end of 2024.
SELECT customer_id, (DATE '2024-12-31' - max(order_date))::INT AS recency_days,
    count(DISTINCT order_id) AS frequency, coalesce(sum(net), 0) AS monetary
FROM $booked_lines
WHERE year(order_date) <= 2024
GROUP BY customer_id
