SELECT revenue, revenue_prior, revenue_yoy_pct FROM $headline
