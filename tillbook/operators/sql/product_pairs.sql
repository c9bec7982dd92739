-- Products that share at least three baskets, counted by brute force.
WITH member AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM $basket_members)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_baskets,
    a.baskets AS baskets_a, b.baskets AS baskets_b
FROM member a JOIN member b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
HAVING count(*) >= 3
