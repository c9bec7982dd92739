SELECT *,
    sum(revenue) OVER (PARTITION BY region ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY region ORDER BY report_date RANGE INTERVAL 27 DAYS PRECEDING) AS revenue_28d,
    sum(revenue) OVER (PARTITION BY region, year(report_date - INTERVAL 3 MONTHS) ORDER BY report_date) AS revenue_fytd
FROM $region_days
