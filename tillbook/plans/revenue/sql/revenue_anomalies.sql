WITH days AS $region_days,
compared AS (
    SELECT today.*, list(earlier.revenue ORDER BY earlier.revenue) AS weeks
    FROM days today CROSS JOIN range(1, 9) back(n)
    JOIN days earlier ON earlier.region = today.region AND earlier.report_date = today.report_date - 7 * n::INT
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT region, report_date, revenue, (weeks[4] + weeks[5]) / 2 AS baseline,
    CASE WHEN revenue > weeks[4] + weeks[5] THEN 'spike' WHEN revenue * 4 < weeks[4] + weeks[5] THEN 'drop' END AS kind
FROM compared
WHERE baseline > 0 AND kind IS NOT NULL
