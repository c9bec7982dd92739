"""Churn prediction and uplift modelling of discounts on retention."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.periods import Period, date_literal
from tillbook.operators.sales import completed_orders, completed_sales
from tillbook.plans.predictions.history import (
    customer_snapshots,
    mean_order_value,
    order_age_days,
    saturate,
    snapshot_features,
    smoothed_order_value,
)
from tillbook.plans.predictions.regression import Features, fit
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

# Treatment window (July to December). A customer counts as treated if any of their lines in it was discounted.
EXPOSURE_DAYS = 184

# Expected variation in the treatment effect between customers, as a fraction of the main effect.
_INTERACTION_SCALE = 0.3


def _churned_in(year: Column | int) -> Column:
    return F.year("churn_dt").eqNullSafe(year)


def churn_prediction(tables: Tables, year: int) -> DataFrame:
    """Return the churn probability and actual outcome in `year` for each customer active at the start of it.

    A logistic regression is trained on snapshots from a year earlier, labelled with churn in the next twelve months.
    """
    cutoff_dates = [Period.year(year - 2).last, Period.year(year - 1).last]
    sales = completed_sales(tables, Period.until(cutoff_dates[1]), keep_lineless=True)
    sales = materialize(sales.select("customer_id", "order_date", "net"))
    snapshots = customer_snapshots(
        tables.customers, sales, cutoff_dates, spend=F.greatest("net", F.lit(0))
    )
    snapshots = materialize(
        snapshots.filter("NOT has_left").withColumn(
            "churned", _churned_in(F.year("as_of") + 1)
        )
    )
    is_training = F.col("as_of") == date_literal(cutoff_dates[0])
    global_mean = mean_order_value(snapshots)
    features = {
        **snapshot_features(),
        "order_value": saturate(smoothed_order_value(global_mean), global_mean),
    }
    model = fit(snapshots.filter(is_training), features, F.col("churned"), "binomial")
    return snapshots.filter(~is_training).select(
        "customer_id", model.predict(features).alias("churn_probability"), "churned"
    )


def _orders_with_discounts(tables: Tables, period: Period) -> DataFrame:
    """Return completed orders with counts of `lines` and `discounted_lines` (those with `discount_pct` in (0, 100])."""
    is_discounted = (F.col("discount_pct") > 0) & (F.col("discount_pct") <= 100)
    by_order = tables.lines_in(period).groupBy("order_id")
    counts = by_order.agg(
        F.count("*").alias("lines"), F.count_if(is_discounted).alias("discounted_lines")
    )
    return (
        completed_orders(tables.orders_in(period))
        .join(counts, "order_id", "left")
        .drop("order_id")
    )


def _discount_propensity_features() -> Features:
    """Build purchase volume features. Both models must control for volume, since buying more makes a discount likelier.

    A discount requires a purchase, so customers with no recent purchases are scored as if they had made one.
    """
    lines, orders = (
        F.greatest(name, F.lit(1)) for name in ("exposed_lines", "exposed_orders")
    )
    return {
        **{
            f"lines_over_{midpoint}": saturate(lines, midpoint)
            for midpoint in (1, 4, 16)
        },
        **{
            f"orders_over_{midpoint}": saturate(orders, midpoint) for midpoint in (1, 4)
        },
    }


def _with_treatment(features: Features, is_treated: Column) -> Features:
    """Add treatment and interaction terms. With -1/2, +1/2 coding, ridge shrinks the effect and favours neither arm."""
    treatment = is_treated.cast("double") - 0.5
    interactions = {
        f"discounted_{name}": value.cast("double") * treatment * _INTERACTION_SCALE
        for name, value in features.items()
    }
    return {**features, "discounted": treatment, **interactions}


def discount_retention_effect(tables: Tables, year: int) -> DataFrame:
    """Estimate annual churn risk with and without a discount for each customer active at the end of `year`.

    Customers who bought in the six months before `year` are split by whether any of their lines was discounted, and
    compared on churn during `year`. Propensity score overlap weights balance the groups, including on purchase volume,
    and a weighted logistic regression then estimates heterogeneous treatment effects. The data are observational:
    unobserved confounders bias `churn_reduction`, so use it to rank customers for an experiment
    rather than as proof of a causal effect.
    """
    training_date = Period.year(year - 1).last
    scoring_date = Period.year(year).last
    orders = materialize(_orders_with_discounts(tables, Period.until(scoring_date)))
    counts = {
        "exposed_orders": F.lit(1),
        "exposed_lines": F.col("lines"),
        "discounts": F.col("discounted_lines"),
    }
    exposure = {
        name: F.when(order_age_days() < EXPOSURE_DAYS, count)
        for name, count in counts.items()
    }
    snapshots = customer_snapshots(
        tables.customers, orders, [training_date, scoring_date], **exposure
    )
    snapshots = materialize(snapshots.filter("NOT has_left"))
    is_training = F.col("as_of") == date_literal(training_date)
    features = {**snapshot_features(), **_discount_propensity_features()}
    training_df = snapshots.filter(is_training & (F.col("exposed_lines") > 0))

    is_treated = F.col("discounts") > 0
    propensity = fit(training_df, features, is_treated, "binomial").predict(features)
    overlap_weight = 2 * F.when(is_treated, 1 - propensity).otherwise(propensity)
    model = fit(
        training_df,
        _with_treatment(features, is_treated),
        _churned_in(year),
        "binomial",
        overlap_weight,
    )
    risks = snapshots.filter(~is_training).select(
        "customer_id",
        model.predict(_with_treatment(features, F.lit(False))).alias(
            "churn_without_discount"
        ),
        model.predict(_with_treatment(features, F.lit(True))).alias(
            "churn_with_discount"
        ),
    )
    return risks.withColumn(
        "churn_reduction",
        F.col("churn_without_discount") - F.col("churn_with_discount"),
    )
