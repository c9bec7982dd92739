SELECT *, count(*) OVER same_day - 1 AS duplicates_removed
FROM sales_orders
WINDOW same_day AS (PARTITION BY customer_id, order_date)
QUALIFY order_id = min(order_id) OVER same_day
