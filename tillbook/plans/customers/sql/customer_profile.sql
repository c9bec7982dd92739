WITH outcomes AS (
    SELECT customer_id, region, segment,
        count(*) FILTER (status = 'completed') AS completed_orders,
        count(*) FILTER (status = 'cancelled') AS cancelled_orders,
        count(*) FILTER (status = 'returned') AS returned_orders,
        max(order_date) FILTER (status = 'completed') AS last_order
    FROM customers LEFT JOIN sales_orders USING (customer_id) GROUP BY ALL
), spend AS (
    SELECT customer_id, sum(net) AS net, count(DISTINCT order_id) AS orders FROM $booked_lines GROUP BY ALL
), favourite AS (
    SELECT customer_id, category AS top_category FROM $product_lines GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY coalesce(sum(net), 0) DESC, category) = 1
)
SELECT outcomes.*, coalesce(net, 0) AS net_revenue, net_revenue / orders AS aov, top_category
FROM outcomes LEFT JOIN spend USING (customer_id) LEFT JOIN favourite USING (customer_id)
