WITH line AS (
    SELECT strftime(order_date, '%Y-%m') AS month, status,
        coalesce(net, 0) AS exact, coalesce(net_rounded, 0) AS rounded,
        CASE
            WHEN order_id > first_id THEN 'duplicate'
            WHEN unit_price <= 0 THEN 'price'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'product'
            ELSE 'kept'
        END AS fate
    FROM (SELECT *, min(order_id) OVER (PARTITION BY customer_id, order_date) AS first_id FROM sales_orders)
    JOIN $valued_lines USING (order_id) JOIN customers USING (customer_id)
)
SELECT month,
    sum(if(status = 'completed', exact, 0)) AS sql_revenue,
    sum(if(status = 'completed', 0, exact)) AS other_status,
    sum(if(fate = 'duplicate', exact, 0)) AS duplicate_orders,
    sum(if(fate = 'price', exact, 0)) AS invalid_prices,
    sum(if(fate = 'product', exact, 0)) AS unknown_products,
    sum(if(fate = 'kept', rounded - exact, 0)) AS rounding,
    sum(if(fate = 'kept', rounded, 0)) AS script_revenue
FROM line
GROUP BY month
