SELECT *, CASE WHEN churn_pct < 12 THEN 'low' WHEN churn_pct < 18 THEN 'medium' WHEN churn_pct >= 18 THEN 'high' END
    AS churn_band
FROM $slice_totals
