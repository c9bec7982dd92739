"""KPIs and chart series on cleaned data.

Unlike the standard reports, these count orders of every status, drop same-day repeat orders, invalid prices and
unknown products, and round each line half-even to whole paise. `revenue_reconciliation` explains the difference.
"""
