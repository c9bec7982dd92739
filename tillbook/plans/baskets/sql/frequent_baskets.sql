WITH RECURSIVE member AS $basket_members,
holding(order_id, ids) AS (
    SELECT order_id, [product_id] FROM member
    UNION ALL
    SELECT order_id, list_append(ids, product_id) FROM holding JOIN member USING (order_id)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= 20
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets
FROM holding
WHERE len(ids) > 1
GROUP BY ids
