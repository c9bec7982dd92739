WITH RECURSIVE link AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM $product_pairs WHERE shared_baskets * 11 >= baskets_a + baskets_b
), reach(product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM $basket_members
    UNION
    SELECT partner, origin FROM reach JOIN link USING (product_id)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, min(origin) AS group_id FROM reach GROUP BY product_id)
