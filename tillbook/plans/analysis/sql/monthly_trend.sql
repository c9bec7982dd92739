SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS month_num,
    coalesce(sum(net_rounded), 0) AS net_revenue, net_revenue / 1000 AS revenue_k
FROM $cleaned_lines
WHERE year(order_date) IN (2023, 2024)
GROUP BY 1, 2
