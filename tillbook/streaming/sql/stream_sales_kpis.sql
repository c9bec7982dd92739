SELECT year(order_date + INTERVAL 9 MONTHS)::INT AS fy, coalesce(sum(net), 0) AS revenue,
    count(DISTINCT order_id) AS order_count, revenue / order_count AS aov, max(order_date) AS last_order
FROM $customer_lines
GROUP BY 1
