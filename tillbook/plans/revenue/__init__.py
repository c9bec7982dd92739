"""Revenue time series, year-over-year variance analysis and reconciliation between reports."""
