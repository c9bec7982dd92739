-- Order lines with their exact value and that value rounded half to even.
SELECT *,
    quantity::DECIMAL(28, 0) * unit_price * (100 - discount_pct) * 0.01 AS net,
    round(net - CASE WHEN abs(net) % 0.02 = 0.005 THEN sign(net) * 0.005 ELSE 0 END, 2) AS net_rounded
FROM order_items
