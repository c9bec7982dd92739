SELECT month, buyer_type, count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS order_count,
    coalesce(sum(net), 0) AS net_revenue
FROM (
    SELECT *, if(month = min(month) OVER (PARTITION BY customer_id), 'new', 'repeat') AS buyer_type FROM $booked_lines
)
GROUP BY ALL
