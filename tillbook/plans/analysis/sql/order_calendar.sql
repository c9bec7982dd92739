SELECT order_id, order_date, year(order_date)::INT AS order_year, quarter(order_date)::INT AS order_quarter,
    month(order_date)::INT AS month_num, strftime(order_date, '%Y-%m') AS month,
    strftime(order_date, '%b') AS month_name,
    order_year + (month_num >= 4)::INT AS fy, (order_quarter + 2) % 4 + 1 AS fiscal_quarter,
    (month_num + 8) % 12 + 1 AS fiscal_month, printf('FY %02d-%02d', (fy - 1) % 100, fy % 100) AS fy_label
FROM sales_orders
