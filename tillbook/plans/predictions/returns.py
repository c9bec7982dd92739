"""Order return risk prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.periods import date_literal, month_start
from tillbook.model import COMPLETED, RETURNED
from tillbook.operators.joins import join_dimension
from tillbook.operators.sales import with_product
from tillbook.plans.predictions.regression import fit
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

# Pseudo-counts used to smooth customer and category return rates towards the overall rate.
_CUSTOMER_PRIOR = 10
_CATEGORY_PRIOR = 100


def _log_relative_return_rate(
    return_count: Column, total_count: Column, overall_rate: float, prior: int
) -> Column:
    """Return the log ratio of the smoothed return rate to the overall rate, or 0 if there are no observations."""
    return F.coalesce(
        F.log((return_count / overall_rate + prior) / (total_count + prior)), F.lit(0)
    )


def _build_customer_return_features(
    orders: DataFrame, overall_rate: float
) -> DataFrame:
    """Compute return propensity per customer and `month`, using only orders from prior months."""
    monthly_counts = orders.groupBy("customer_id", "month").agg(
        F.count_if("label").alias("returns"), F.count("label").alias("seen")
    )
    prior_months = (
        Window.partitionBy("customer_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    propensity = _log_relative_return_rate(
        F.sum("returns").over(prior_months),
        F.sum("seen").over(prior_months),
        overall_rate,
        _CUSTOMER_PRIOR,
    )
    return monthly_counts.select(
        "customer_id", "month", propensity.alias("customer_tendency")
    )


def _build_order_features(
    tables: Tables, labelled_orders: DataFrame, overall_rate: float
) -> DataFrame:
    """Compute size, discount and category return propensity features for each order."""
    labelled_lines = with_product(
        tables.lines.join(labelled_orders, "order_id"), tables.products, "category"
    )
    propensity = _log_relative_return_rate(
        F.count_if("label"), F.count("*"), overall_rate, _CATEGORY_PRIOR
    )
    categories = materialize(
        labelled_lines.groupBy("category").agg(propensity.alias("tendency"))
    )
    products = materialize(
        join_dimension(tables.products, categories, "category").select(
            "product_id", "tendency"
        )
    )
    discount = F.least(F.greatest("discount_pct", F.lit(0)), F.lit(100)).cast("double")
    return (
        join_dimension(tables.lines, products, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.abs(F.col("unit_price").cast("double") * F.col("quantity"))).alias(
                "value"
            ),
            F.avg(discount).alias("mean_discount"),
            F.avg("tendency").alias("mean_tendency"),
            F.max("tendency").alias("worst_tendency"),
        )
    )


def return_risk(tables: Tables, scored_from: date) -> DataFrame:
    """Return the predicted return probability and actual outcome of completed or returned orders from `scored_from` on.

    A logistic regression model is trained on orders before that date. Customer history uses the same cutoff, so
    the outcomes of scored orders cannot leak into the predictions.
    """
    is_before_cutoff = F.col("order_date") < date_literal(scored_from)
    is_returned = F.col("status") == RETURNED
    orders = tables.orders.filter(F.col("status").isin(COMPLETED, RETURNED)).select(
        "order_id",
        "customer_id",
        F.when(is_before_cutoff, month_start("order_date"))
        .otherwise(date_literal(scored_from))
        .alias("month"),
        is_returned.alias("returned"),
        F.when(is_before_cutoff, is_returned).alias("label"),
    )
    is_labelled = F.col("label").isNotNull()
    overall_rate = orders.agg(
        (F.count_if("label") + 0.5) / (F.count("label") + 1)
    ).first()[0]
    features_df = join_dimension(
        orders,
        _build_customer_return_features(orders, overall_rate),
        ["customer_id", "month"],
    )
    features_df = features_df.join(
        _build_order_features(tables, orders.filter(is_labelled), overall_rate),
        "order_id",
        "left",
    )
    features_df = materialize(features_df.drop("customer_id", "month").fillna(0))
    features = {
        "customer_tendency": F.col("customer_tendency"),
        "mean_tendency": F.col("mean_tendency"),
        "worst_tendency": F.col("worst_tendency"),
        "no_lines": F.col("lines") == 0,
        "lines": F.log1p("lines"),
        "value": F.log10(F.col("value") + 1),
        "discounted": F.col("mean_discount") > 0,
        "discount": F.log10(F.col("mean_discount") + 1),
    }
    model = fit(features_df.filter(is_labelled), features, F.col("label"), "binomial")
    return features_df.filter(~is_labelled).select(
        "order_id", model.predict(features).alias("return_probability"), "returned"
    )
