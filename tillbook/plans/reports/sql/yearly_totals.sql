SELECT year(order_date)::INT AS fiscal_year, count(DISTINCT order_id) AS total_orders, sum(net) AS net_revenue
FROM $customer_lines
GROUP BY 1
