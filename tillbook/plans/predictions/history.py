"""Point-in-time customer snapshots and features."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import safe_divide, total
from tillbook.functions.periods import Period, date_literal
from tillbook.model import REGIONS, SEGMENTS
from tillbook.operators.sales import filter_by_period
from tillbook.plans.predictions.regression import Features

RECENT_DAYS = 90
DAYS_PER_YEAR = 365.25

# Order date quantile used as the start of the history, so misdated orders cannot extend it.
_MISDATED_SHARE = 0.001
# Smoothing priors: one order in `_PRIOR_YEARS` years, and `_PRIOR_ORDERS` orders at the global mean value.
_PRIOR_YEARS = 0.5
_PRIOR_ORDERS = 5


def order_age_days() -> Column:
    """Return the days from order date to snapshot date, for use in the `measures` of `customer_snapshots`."""
    return F.datediff("as_of", "order_date")


def customer_snapshots(
    customers: DataFrame, orders: DataFrame, days: Sequence[date], **measures: Column
) -> DataFrame:
    """Build one row per `as_of` date and customer registered by then, aggregating their orders up to that date.

    Each of `measures` is summed over those orders, and `observed_days` is the length of the observation window.
    `has_left` indicates whether the customer had churned by then. `churn_dt` is passed through for building labels
    and must not be used as a feature, as it would leak the target.
    """
    as_of = F.explode(F.array([date_literal(day) for day in days]))
    age = order_age_days()
    history = filter_by_period(orders, Period.until(max(days)))
    (start_day,) = history.agg(
        F.percentile(F.unix_date("order_date"), _MISDATED_SHARE).cast("int")
    ).first()
    all_measures = {
        "orders": F.lit(1),
        "recent_orders": (age < RECENT_DAYS).cast("int"),
    } | measures
    totals = [total(measure).alias(name) for name, measure in all_measures.items()]
    by_snapshot = (
        history.withColumn("as_of", as_of)
        .filter(age >= 0)
        .groupBy("customer_id", "as_of")
    )
    activity = by_snapshot.agg(
        F.min(age).alias("idle_days"), F.max(age).alias("buying_days"), *totals
    )

    tenure = F.datediff("as_of", "registration_dt")
    observed_days = F.greatest(
        F.least(tenure, F.unix_date("as_of") - F.lit(start_day).cast("int")),
        "buying_days",
        F.lit(0),
    )
    registered = customers.withColumn("as_of", as_of).filter(tenure >= 0)
    return registered.join(activity, ["customer_id", "as_of"], "left").select(
        "customer_id",
        "as_of",
        "region",
        "segment",
        "churn_dt",
        F.coalesce(F.col("churn_dt") <= F.col("as_of"), F.lit(False)).alias("has_left"),
        tenure.alias("tenure_days"),
        observed_days.alias("observed_days"),
        F.coalesce("idle_days", observed_days).alias("idle_days"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in all_measures],
    )


def order_rate() -> Column:
    """Return smoothed orders per observed year. Unlike a count, this is comparable across snapshot dates."""
    return (F.col("orders") + 1) / (
        F.col("observed_days") / DAYS_PER_YEAR + _PRIOR_YEARS
    )


def mean_order_value(snapshots: DataFrame) -> float:
    """Return the mean order value, or 1 if nothing was spent. `snapshots` must include the `spend` measure."""
    return snapshots.agg(safe_divide(F.sum("spend"), F.sum("orders"))).first()[0] or 1.0


def smoothed_order_value(global_mean: float) -> Column:
    """Return a customer's mean order value, shrunk towards `global_mean` when they have few orders."""
    return (F.col("spend").cast("double") + _PRIOR_ORDERS * global_mean) / (
        F.col("orders") + _PRIOR_ORDERS
    )


def saturate(value: Column, midpoint: float) -> Column:
    """Scale a non-negative value to [0, 1), with `midpoint` at 0.5, so that one huge account cannot dominate a fit."""
    return value / (value + midpoint)


def snapshot_features() -> Features:
    """Build model features from `customer_snapshots` columns, all between 0 and 1."""
    rate = order_rate()
    idle_days = F.col("idle_days")
    tenure = F.col("tenure_days")
    has_no_orders = F.col("orders") == 0
    new_customer_score = 1 - saturate(tenure, RECENT_DAYS)
    return {
        **{f"segment_{code}": F.col("segment") == code for code in SEGMENTS},
        **{f"region_{code}": F.col("region") == code for code in REGIONS},
        "no_orders": has_no_orders,
        "some_orders": saturate(rate, 1),
        "many_orders": saturate(rate, 8),
        "recent_pace": saturate(
            F.col("recent_orders") / rate, RECENT_DAYS / DAYS_PER_YEAR
        ),
        "idleness": saturate(idle_days, RECENT_DAYS),
        "orders_missed": saturate(rate * idle_days / DAYS_PER_YEAR, 2),
        "seniority": saturate(tenure, 730),
        "newcomer": new_customer_score,
        "newcomer_without_orders": F.when(has_no_orders, new_customer_score).otherwise(
            0
        ),
    }
