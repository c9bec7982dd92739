SELECT strftime(order_date, '%Y-%m') AS month, category, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (status = 'returned') AS returned_orders,
    count(DISTINCT order_id) FILTER (status = 'cancelled') AS cancelled_orders,
    returned_orders * 100 / order_count AS return_pct,
    coalesce(sum(net) FILTER (status IN ('returned', 'cancelled')), 0) AS lost_revenue
FROM $valued_lines JOIN sales_orders USING (order_id) JOIN products USING (product_id)
GROUP BY 1, 2
