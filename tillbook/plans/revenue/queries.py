"""Entry points for the revenue time series and bridges."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import REPORT_YEAR
from tillbook.plans.revenue import bridges, changes, daily
from tillbook.sources.tables import load_tables


def daily_revenue_rolling(spark: SparkSession, source: str) -> DataFrame:
    """Return gap-filled daily revenue by region, with rolling and fiscal year-to-date sums."""
    return daily.with_rolling_sums(daily.daily_revenue(load_tables(spark, source)))


def revenue_anomalies(
    spark: SparkSession, source: str, weeks: int = 8, factor: int = 2
) -> DataFrame:
    """Return the days on which a region's revenue is far above or below its weekday baseline."""
    return daily.revenue_anomalies(
        daily.daily_revenue(load_tables(spark, source)), weeks, factor
    )


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile monthly revenue between the standard reports and the cleaned analysis."""
    return bridges.revenue_reconciliation(load_tables(spark, source))


def price_volume_bridge(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price and assortment effects."""
    return bridges.price_volume_bridge(load_tables(spark, source), year)


def revenue_change_drivers(
    spark: SparkSession, source: str, year: int = REPORT_YEAR, top: int = 5
) -> DataFrame:
    """Return the combinations of region, segment, category and product that best explain the change in revenue."""
    return changes.explain_change(
        changes.aggregate_revenue(load_tables(spark, source), year), top
    )
