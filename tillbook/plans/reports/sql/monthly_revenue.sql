SELECT month, year(order_date)::INT AS fiscal_year, month(order_date)::INT AS month_num, region, segment,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
    sum(net) AS net_revenue, avg(net) AS avg_order_value
FROM $customer_lines
GROUP BY ALL
