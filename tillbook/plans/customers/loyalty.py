"""Repeat purchase and buyer activity metrics.

Orders are reduced to one row per customer and day or month before any per-customer window, so the date range
bounds the size of a window partition even for an account with a large share of all orders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.bands import frequency_band
from tillbook.functions.money import EXACT_DECIMAL_TYPE, percent, safe_divide, total
from tillbook.functions.periods import Period, month_label, month_start
from tillbook.operators.sales import (
    completed_orders,
    completed_sales,
    sum_sales_measures,
)
from tillbook.sources.tables import Tables


def new_vs_repeat_revenue(tables: Tables) -> DataFrame:
    """Return monthly buyers, orders and revenue, split into new (first purchase month) and repeat buyers."""
    month = month_start("order_date").alias("month")
    monthly_sales = (
        completed_sales(tables).groupBy("customer_id", month).agg(*sum_sales_measures())
    )
    is_first_month = F.col("month") == F.min("month").over(
        Window.partitionBy("customer_id")
    )
    return (
        monthly_sales.withColumn(
            "buyer_type", F.when(is_first_month, "new").otherwise("repeat")
        )
        .groupBy("month", "buyer_type")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("order_count").alias("order_count"),
            total("net").cast(EXACT_DECIMAL_TYPE).alias("net_revenue"),
        )
        .withColumn("month", month_label("month"))
    )


def frequency_band_migration(orders: DataFrame, year: int) -> DataFrame:
    """Count buyers for each transition between purchase-frequency bands from the prior year to `year`."""
    is_current_year = Period.year(year).holds("order_date")
    buyers = (
        completed_orders(orders, Period.year(year, with_prior=True))
        .groupBy("customer_id")
        .agg(
            frequency_band(F.count_if(~is_current_year)).alias("band_prior"),
            frequency_band(F.count_if(is_current_year)).alias("band_current"),
        )
    )
    transitions = buyers.groupBy("band_prior", "band_current").agg(
        F.count("*").alias("customer_count")
    )
    prior_band_total = F.sum("customer_count").over(Window.partitionBy("band_prior"))
    return transitions.withColumn(
        "pct_of_prior_band", percent("customer_count", prior_band_total)
    )


def _get_purchase_days(orders: DataFrame) -> DataFrame:
    """Return each customer's distinct completed order dates, with `visit_no` and the `gap` in days to the next."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    purchase_days = (
        completed_orders(orders).select("customer_id", "order_date").distinct()
    )
    return purchase_days.withColumns(
        {
            "visit_no": F.row_number().over(customer_window),
            "gap": F.datediff(F.lead("order_date").over(customer_window), "order_date"),
        }
    )


def repurchase_intervals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of days between purchases by segment, using a histogram."""
    intervals = (
        _get_purchase_days(orders).dropna(subset="gap").join(customers, "customer_id")
    )
    histogram = intervals.groupBy("segment", "gap").agg(
        F.count("*").alias("gaps"),
        F.count_if(F.col("visit_no") == 1).alias("first_gaps"),
    )
    segment_window = Window.partitionBy("segment")
    histogram = histogram.withColumns(
        {
            "no_longer": F.sum("gaps").over(segment_window.orderBy("gap")),
            "all_gaps": F.sum("gaps").over(segment_window),
        }
    )

    def compute_percentile(pct: int) -> Column:
        return F.min(
            F.when(F.col("no_longer") * 100 >= F.col("all_gaps") * pct, F.col("gap"))
        )

    return histogram.groupBy("segment").agg(
        F.sum("first_gaps").alias("repeat_customers"),
        F.sum("gaps").alias("gap_count"),
        safe_divide(F.sum(F.col("gap") * F.col("gaps")), F.sum("gaps")).alias(
            "mean_days"
        ),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
    )


def rolling_active_buyers(
    orders: DataFrame, window_sizes: Sequence[int] = (1, 30, 365)
) -> DataFrame:
    """Count exact distinct buyers over trailing `window_sizes` (in days), daily from the first order to the last.

    A purchase makes its buyer active until the window expires or their next purchase. These intervals never
    overlap, so the count is a running sum of start and end events, without exploding orders into one row per day.
    """
    count_cols = {size: f"buyers_{size}d" for size in window_sizes}

    def build_event(day: Column, delta: int, affected_sizes: Sequence[int]) -> Column:
        delta_cols = [
            F.lit(delta if size in affected_sizes else 0).alias(name)
            for size, name in count_cols.items()
        ]
        return F.struct(
            day.alias("day"), F.lit(delta > 0).alias("has_orders"), *delta_cols
        )

    start_event = build_event(F.col("order_date"), 1, window_sizes)
    end_events = [
        build_event(F.date_add("order_date", F.least("gap", F.lit(size))), -1, [size])
        for size in window_sizes
    ]
    daily_deltas = (
        _get_purchase_days(orders)
        .select(F.inline(F.array(start_event, *end_events)))
        .groupBy("day")
        .agg(
            F.max("has_orders").alias("has_orders"),
            *[F.sum(name).alias(name) for name in count_cols.values()],
        )
    )
    date_window = Window.orderBy("day")
    last_order_date = F.max(F.when(F.col("has_orders"), F.col("day"))).over(
        Window.partitionBy()
    )
    active_counts = daily_deltas.select(
        "day",
        F.least(F.date_sub(F.lead("day").over(date_window), 1), last_order_date).alias(
            "holds_until"
        ),
        *[F.sum(name).over(date_window).alias(name) for name in count_cols.values()],
    )
    return active_counts.filter(F.col("day") <= F.col("holds_until")).select(
        F.explode(F.sequence("day", "holds_until")).alias("report_date"),
        *count_cols.values(),
    )
