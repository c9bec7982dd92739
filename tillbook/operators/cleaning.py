"""Cleaning rules: deduplicate orders by customer and date, and reject order lines without a positive price."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_DEDUP_KEYS = ("customer_id", "order_date")


def dedup_orders(
    orders: DataFrame, keys: Sequence[str] = ORDER_DEDUP_KEYS
) -> DataFrame:
    """Keep the first order entered (the lowest id) for each key and count the others in `duplicates_removed`.

    Uses an aggregate rather than a window, so hot keys such as walk-in accounts are reduced before the shuffle.
    """
    value_columns = [name for name in orders.columns if name not in (*keys, "order_id")]
    deduplicated = orders.groupBy(*keys).agg(
        F.min("order_id").alias("order_id"),
        *[F.min_by(name, "order_id").alias(name) for name in value_columns],
        (F.count("*") - 1).alias("duplicates_removed"),
    )
    return deduplicated.select(*orders.columns, "duplicates_removed")


def has_valid_price() -> Column:
    return F.col("unit_price") > 0


def validate_prices(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split order lines into valid (price > 0) and rejected (price <= 0) DataFrames."""
    return lines.filter(has_valid_price()), lines.filter(~has_valid_price())
