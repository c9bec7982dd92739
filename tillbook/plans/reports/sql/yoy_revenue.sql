SELECT month(order_date)::INT AS month_num,
    sum(if(year(order_date) = 2024, net, 0)) AS rev_fy24,
    sum(if(year(order_date) = 2023, net, 0)) AS rev_fy23,
    round(((rev_fy24 - rev_fy23) * 100 / nullif(rev_fy23, 0))::DECIMAL(38, 9), 2) AS yoy_growth_pct
FROM $customer_lines
GROUP BY 1
