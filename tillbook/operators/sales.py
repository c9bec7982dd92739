"""Joins and aggregations that derive sales from order lines.

Unless a report needs product detail, lines are aggregated per order before any join. This shrinks the largest
shuffle, turns distinct order counts into plain sums, and reduces an order of any size to one row.

A *sales* DataFrame has `customer_id`, `order_date`, `has_lines` and three additive measures: `order_count`,
`net` (null if no line has a known discount) and `valued_lines` (the number of lines contributing to `net`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import line_subtotal, line_sum, subtotal_sum
from tillbook.functions.periods import Period, month_label, month_start
from tillbook.model import COMPLETED
from tillbook.operators.joins import join_dimension
from tillbook.sources.layout import ORDER_MONTH
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

SALES_MEASURES = ("order_count", "net", "valued_lines")


def with_order_month(orders: DataFrame) -> DataFrame:
    """Add the month partition column used by stored orders."""
    return orders.withColumn(ORDER_MONTH, month_label("order_date"))


def filter_by_period(df: DataFrame, period: Period | None) -> DataFrame:
    """Return the rows whose `order_date` is in `period`, or all rows if `period` is None."""
    return df if period is None else df.filter(period.holds("order_date"))


def completed_orders(orders: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the ID, customer and date of orders whose status is exactly `completed`."""
    return (
        filter_by_period(orders, period)
        .filter(F.col("status") == COMPLETED)
        .select("order_id", "customer_id", "order_date")
    )


def order_sales(
    orders: DataFrame,
    lines: DataFrame,
    rounded: bool = False,
    keep_lineless: bool = False,
) -> DataFrame:
    """Return a sales DataFrame with one row per order. If `rounded`, round each line to whole paise."""
    order_totals = lines.groupBy("order_id").agg(
        line_sum(rounded=rounded).alias("net"),
        F.count("discount_pct").alias("valued_lines"),
    )
    return orders.join(
        order_totals, "order_id", "left" if keep_lineless else "inner"
    ).withColumns(
        {
            "has_lines": F.col("valued_lines").isNotNull(),
            "order_count": F.lit(1).cast("long"),
        }
    )


def completed_sales(
    tables: Tables, period: Period | None = None, keep_lineless: bool = False
) -> DataFrame:
    """Return one row per completed order with its exact net revenue. No data cleaning is applied."""
    return order_sales(
        completed_orders(tables.orders_in(period)),
        tables.lines_in(period),
        keep_lineless=keep_lineless,
    )


def completed_lines(tables: Tables, period: Period | None = None) -> DataFrame:
    """Return the lines of completed orders, each with its order's customer and date."""
    return tables.lines_in(period).join(
        completed_orders(tables.orders_in(period)), "order_id"
    )


def customer_lines(
    tables: Tables, period: Period | None, *attributes: str
) -> DataFrame:
    """Return `completed_lines` for known customers. Attributes are joined to orders first, as they have fewer rows."""
    orders = with_customer(
        completed_orders(tables.orders_in(period)), tables.customers, *attributes
    )
    return with_order(tables.lines_in(period), orders)


def sum_sales_measures() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in SALES_MEASURES]


def category_sales(
    lines: DataFrame,
    order_attributes: Sequence[str],
    rounded: bool = False,
    **measures: Column
) -> DataFrame:
    """Aggregate sales measures by order and category. `lines` must include `category` and `order_attributes`.

    `order_count` is 1 on exactly one row per order, so the result supports both order-level and category-level
    reports. An unmatched outer join row represents an order with no lines. `net` is a `line_subtotal`.
    """
    category_totals = lines.groupBy("order_id", *order_attributes, "category").agg(
        (F.count("quantity") > 0).alias("has_lines"),
        line_subtotal(rounded=rounded).alias("net"),
        F.count("discount_pct").alias("valued_lines"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    is_first = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    return category_totals.withColumn("order_count", is_first.cast("long"))


def compute_rollups(
    df: DataFrame, grains: Sequence[Sequence[str]], *extra_measures: Column
) -> list[DataFrame]:
    """Aggregate `category_sales` and `extra_measures` in one pass and return a materialized DataFrame per grain."""
    measures = [
        *(
            (subtotal_sum if name == "net" else F.sum)(name).alias(name)
            for name in SALES_MEASURES
        ),
        *extra_measures,
    ]
    group_cols = list(dict.fromkeys(name for grain in grains for name in grain))
    rollups = materialize(
        df.groupingSets(grains, *group_cols).agg(
            F.grouping_id().alias("grain"), *measures
        )
    )

    def select_grain(grain: Sequence[str]) -> DataFrame:
        grouping_bits = "".join("0" if name in grain else "1" for name in group_cols)
        return rollups.filter(F.col("grain") == int(grouping_bits, 2)).drop(
            "grain", *set(group_cols) - set(grain)
        )

    return [select_grain(grain) for grain in grains]


def truncate_to_month(df: DataFrame) -> DataFrame:
    """Truncate `order_date` to the start of the month so orders can be pre-aggregated for monthly reports."""
    return df.withColumn("order_date", month_start("order_date"))


def with_order(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join `lines` to `orders`, where `orders` is itself the result of a join or aggregation.

    Spark cannot estimate the size of such a result. The merge hint stops it from broadcasting the lines instead.
    """
    return lines.join(orders.hint("merge"), "order_id")


def _join_attributes(
    df: DataFrame,
    dimension: DataFrame,
    join_key: str,
    attributes: Sequence[Column | str],
    spread_by: str | None = None,
) -> DataFrame:
    return join_dimension(
        df,
        dimension.select(join_key, *attributes),
        join_key,
        "inner" if attributes else "left_semi",
        spread_by,
    )


def with_customer(
    df: DataFrame, customers: DataFrame, *attributes: str, spread_by: str | None = None
) -> DataFrame:
    """Keep rows with a matching customer and add the given attributes. See `join_dimension` for `spread_by`."""
    return _join_attributes(df, customers, "customer_id", attributes, spread_by)


def with_product(
    df: DataFrame, products: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Keep rows with a matching product and add the given attributes."""
    return _join_attributes(df, products, "product_id", attributes)


def sales_with_buyers(
    sales: DataFrame, customers: DataFrame, *attributes: str, **periods: Column
) -> DataFrame:
    """Aggregate sales measures and count distinct `buyers` by customer attributes and named periods.

    Pre-aggregating per customer turns the distinct count into a plain count. It also avoids join skew: a walk-in
    counter account, which may hold a large share of all orders, is reduced to one row per period before the join.
    """
    period_cols = [period.alias(name) for name, period in periods.items()]
    customer_totals = sales.groupBy("customer_id", *period_cols).agg(
        *sum_sales_measures()
    )
    matched_sales = customer_totals.join(
        customers.select("customer_id", *attributes), "customer_id"
    )
    return matched_sales.groupBy(*periods, *attributes).agg(
        F.count("*").alias("buyers"), *sum_sales_measures()
    )
