"""Revenue bridges that fully reconcile the difference between two revenue figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import (
    EXACT_DECIMAL_TYPE,
    MONEY_DECIMAL_TYPE,
    line_sum,
    rounded_ratio,
    total,
    zero_if_null,
)
from tillbook.functions.periods import Period, month_label, month_start
from tillbook.model import COMPLETED
from tillbook.operators.cleaning import ORDER_DEDUP_KEYS, dedup_orders, has_valid_price
from tillbook.operators.joins import join_dimension
from tillbook.operators.sales import completed_lines, with_customer, with_order
from tillbook.sources.tables import Tables


def revenue_reconciliation(tables: Tables) -> DataFrame:
    """Reconcile monthly revenue between the standard reports and the cleaned analysis.

    `sql_revenue + other_status - duplicate_orders - invalid_prices - unknown_products + rounding` equals
    `script_revenue`. A line that fails several cleaning rules is attributed to the first one.
    """
    first_orders = dedup_orders(tables.orders).select(
        *ORDER_DEDUP_KEYS, F.col("order_id").alias("first_id")
    )
    orders = with_customer(
        join_dimension(tables.orders, first_orders, list(ORDER_DEDUP_KEYS)),
        tables.customers,
    )
    known_products = tables.products.select("product_id", F.lit(True).alias("is_known"))
    lines = join_dimension(
        with_order(tables.lines, orders), known_products, "product_id", "left"
    )
    removal_rules = {
        "duplicate_orders": F.col("order_id") > F.col("first_id"),
        "invalid_prices": ~has_valid_price(),
        "unknown_products": F.col("is_known").isNull(),
    }
    subtotals = lines.groupBy(
        month_start("order_date").alias("start"),
        F.col("status").eqNullSafe(COMPLETED).alias("completed"),
        F.coalesce(
            *[F.when(condition, name) for name, condition in removal_rules.items()]
        ).alias("removed_as"),
    ).agg(line_sum().alias("exact"), line_sum(rounded=True).alias("rounded"))

    is_completed = F.col("completed")
    is_valid = F.col("removed_as").isNull()
    return subtotals.groupBy(month_label("start").alias("month")).agg(
        total("exact", is_completed).alias("sql_revenue"),
        total("exact", ~is_completed).alias("other_status"),
        *[
            total("exact", F.col("removed_as") == name).alias(name)
            for name in removal_rules
        ],
        (total("rounded", is_valid) - total("exact", is_valid)).alias("rounding"),
        total("rounded", is_valid).cast(MONEY_DECIMAL_TYPE).alias("script_revenue"),
    )


def price_volume_bridge(tables: Tables, year: int) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price and assortment effects.

    For a product sold in both years, the volume effect is the change in units times the prior-year mean price, and
    the price effect is the remainder. For any other product, the whole change is attributed to assortment. Lines
    with a null discount are excluded because they have units but no revenue value.
    """
    is_current_year = Period.year(year).holds("order_date")
    product_totals = (
        completed_lines(tables, Period.year(year, with_prior=True))
        .filter(F.col("discount_pct").isNotNull())
        .groupBy("product_id")
        .agg(
            total("quantity", ~is_current_year).alias("units_prior"),
            total("quantity", is_current_year).alias("units"),
            zero_if_null(line_sum(where=~is_current_year)).alias("revenue_prior"),
            zero_if_null(line_sum(where=is_current_year)).alias("revenue"),
        )
    )
    sold_in_both_years = (F.col("units_prior") > 0) & (F.col("units") > 0)
    change = F.col("revenue") - F.col("revenue_prior")
    volume_effect = rounded_ratio(
        (F.col("units") - F.col("units_prior")) * F.col("revenue_prior"),
        "units_prior",
        2,
    )
    return (
        product_totals.join(tables.products, "product_id")
        .withColumn("volume", volume_effect.cast(EXACT_DECIMAL_TYPE))
        .groupBy("category")
        .agg(
            total("revenue_prior").cast(EXACT_DECIMAL_TYPE).alias("revenue_prior"),
            total("volume", sold_in_both_years)
            .cast(MONEY_DECIMAL_TYPE)
            .alias("volume_effect"),
            total(change - F.col("volume"), sold_in_both_years)
            .cast(EXACT_DECIMAL_TYPE)
            .alias("price_effect"),
            total(change, ~sold_in_both_years)
            .cast(EXACT_DECIMAL_TYPE)
            .alias("assortment_effect"),
            total("revenue").cast(EXACT_DECIMAL_TYPE).alias("revenue_current"),
        )
    )
