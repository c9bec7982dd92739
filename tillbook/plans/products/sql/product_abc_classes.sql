WITH product AS (
    SELECT product_id, coalesce(sum(net) FILTER (year(order_date) = 2024), 0) AS net_revenue
    FROM products LEFT JOIN $booked_lines USING (product_id) GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(net_revenue) OVER best AS running,
        sum(greatest(net_revenue, 0)) OVER () AS earned
    FROM product WINDOW best AS (ORDER BY net_revenue DESC, product_id)
)
SELECT product_id, net_revenue, sales_rank, if(net_revenue > 0, running * 100 / earned, NULL) AS cumulative_pct,
    CASE
        WHEN net_revenue > 0 AND running - net_revenue < earned * 0.8 THEN 'A'
        WHEN net_revenue > 0 AND running - net_revenue < earned * 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
