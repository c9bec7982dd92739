"""Named bands for order counts, churn rates and discounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def frequency_band(orders: Column) -> Column:
    """Return the purchase-frequency band for a customer's order count."""
    return (
        F.when(orders >= 10, "Loyal (10+)")
        .when(orders >= 5, "Regular (5-9)")
        .when(orders >= 2, "Occasional (2-4)")
        .when(orders == 1, "One-Time")
        .otherwise("None")
    )


def churn_band(churn_pct: Column, low: float = 12, high: float = 18) -> Column:
    """Classify a churn rate as low (below `low`), high (at least `high`) or medium. Nulls are preserved."""
    return (
        F.when(churn_pct >= high, "high")
        .when(churn_pct >= low, "medium")
        .when(churn_pct < low, "low")
    )


def discount_band(discount_pct: Column) -> Column:
    """Return the band for a discount percentage. Upper bounds are inclusive."""
    return (
        F.when(discount_pct.isNull(), "unknown")
        .when(~discount_pct.between(0, 100), "invalid")
        .when(discount_pct == 0, "none")
        .when(discount_pct <= 10, "low")
        .when(discount_pct <= 20, "medium")
        .otherwise("high")
    )
