SELECT *, shared_baskets / baskets_a AS confidence_ab, shared_baskets / baskets_b AS confidence_ba,
    shared_baskets * (SELECT count(DISTINCT order_id) FROM $basket_members) / (baskets_a * baskets_b) AS lift
FROM $product_pairs
