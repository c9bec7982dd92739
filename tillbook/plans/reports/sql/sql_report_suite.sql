WITH sold AS $customer_lines,
category AS (
    SELECT round(sum(net), 2) AS revenue FROM $product_lines WHERE year(order_date) = 2024
    GROUP BY category ORDER BY revenue DESC NULLS LAST LIMIT 10
),
buyer AS (SELECT count(*) AS n FROM sales_orders WHERE status = 'completed' GROUP BY customer_id)
SELECT 'monthly_revenue' AS report, count(DISTINCT (month, region, segment)) AS row_count,
    count(DISTINCT order_id)::DECIMAL(38, 6) AS control_total
FROM sold
UNION ALL
SELECT 'yoy_revenue', count(DISTINCT month(order_date)), coalesce(sum(net) FILTER (year(order_date) = 2024), 0)
FROM sold
UNION ALL
SELECT 'region_performance', count(DISTINCT region), count(DISTINCT order_id) FROM sold WHERE year(order_date) = 2024
UNION ALL
SELECT 'segment_performance', count(DISTINCT segment), count(*)
FROM sales_orders JOIN customers USING (customer_id) WHERE status = 'completed' AND year(order_date) = 2024
UNION ALL
SELECT 'churn_by_quarter', count(DISTINCT quarter(churn_dt)), count(*) FROM customers WHERE year(churn_dt) = 2024
UNION ALL
SELECT 'category_profitability', count(*), coalesce(sum(revenue), 0)::DECIMAL(38, 6) FROM category
UNION ALL
SELECT 'frequency_cohorts', count(DISTINCT (n >= 2, n >= 5, n >= 10)), count(*) FROM buyer
