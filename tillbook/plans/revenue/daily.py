"""Daily revenue by region. Window functions in this module operate on one row per region and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import EXACT_DECIMAL_TYPE, safe_divide, total
from tillbook.functions.periods import Period, fiscal_year
from tillbook.operators.sales import completed_sales, with_customer
from tillbook.operators.timeline import fill_gaps
from tillbook.sources.tables import Tables


def aggregate_daily_sales(tables: Tables, period: Period | None = None) -> DataFrame:
    """Aggregate exact `revenue` and `order_count` by region and `report_date`, omitting days without sales."""
    return (
        with_customer(completed_sales(tables, period), tables.customers, "region")
        .groupBy("region", F.col("order_date").alias("report_date"))
        .agg(
            total("net").cast(EXACT_DECIMAL_TYPE).alias("revenue"),
            F.count("*").alias("order_count"),
        )
    )


def daily_revenue(tables: Tables) -> DataFrame:
    """Return daily revenue by region from the first to the last sale across all regions, filling gaps with 0."""
    return fill_gaps(
        aggregate_daily_sales(tables).drop("order_count"),
        "region",
        "report_date",
        "DAY",
    )


def with_rolling_sums(daily_df: DataFrame) -> DataFrame:
    """Add trailing 7-day, trailing 28-day and fiscal year-to-date revenue to the `daily_revenue` output."""
    window = Window.partitionBy("region").orderBy("report_date")
    fytd_window = Window.partitionBy("region", fiscal_year("report_date")).orderBy(
        "report_date"
    )
    rolling_sums = {
        f"revenue_{days}d": F.sum("revenue").over(window.rowsBetween(1 - days, 0))
        for days in (7, 28)
    }
    return daily_df.withColumns(rolling_sums).withColumn(
        "revenue_fytd", F.sum("revenue").over(fytd_window)
    )


def revenue_anomalies(
    daily_df: DataFrame, weeks: int = 8, factor: int = 2
) -> DataFrame:
    """Return the days in `daily_revenue` that are more than `factor` times above or below their weekday baseline.

    The baseline is the median of the same weekday in the previous `weeks` weeks, so it is robust to an earlier
    promotion or closure. Days with less history, or with a baseline of 0 or below, are never flagged.
    """
    window = Window.partitionBy("region").orderBy("report_date")
    lagged_revenue = F.array(
        [F.lag("revenue", 7 * week).over(window) for week in range(1, weeks + 1)]
    )
    history = F.col("history")
    # Use twice the median to keep the comparisons in exact decimal arithmetic.
    median_x2 = history[(weeks - 1) // 2] + history[weeks // 2]
    revenue = F.col("revenue")
    kind = F.when(revenue * 2 > median_x2 * factor, "spike").when(
        revenue * 2 * factor < median_x2, "drop"
    )
    return (
        daily_df.withColumn("history", F.sort_array(F.array_compact(lagged_revenue)))
        .withColumn("history", F.when(F.size(history) == weeks, history))
        .filter((median_x2 > 0) & kind.isNotNull())
        .select(
            "region",
            "report_date",
            "revenue",
            safe_divide(median_x2, 2).alias("baseline"),
            kind.alias("kind"),
        )
    )
