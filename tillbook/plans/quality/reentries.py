"""Classify the orders removed by deduplicating on customer and order date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import EXACT_DECIMAL_TYPE, line_sum, zero_if_null
from tillbook.operators.cleaning import ORDER_DEDUP_KEYS
from tillbook.operators.joins import join_dimension
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

LINE_CONTENT_COLUMNS = ("product_id", "quantity", "unit_price", "discount_pct")
FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")


def _contents(lines: DataFrame) -> DataFrame:
    """Compute each order's line count, net value and fingerprint.

    The fingerprint sums 128 bits of hash per line. It is independent of line order, accounts for duplicate lines
    and, unlike a sorted list, has a fixed size regardless of the number of lines.
    """
    line_json = F.to_json(F.struct(*LINE_CONTENT_COLUMNS))
    hashes = [
        F.sum(F.xxhash64(F.lit(name), line_json).cast("decimal(28, 0)")).alias(name)
        for name in FINGERPRINT_COLUMNS
    ]
    return lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"), line_sum().alias("net"), *hashes
    )


def reentered_orders(tables: Tables) -> DataFrame:
    """Classify each order that deduplication drops because its customer ordered earlier the same day.

    `verdict` is `reentered` if an earlier order that day has identical lines (`copy_of` is the first such order),
    `empty` if the order has no lines, and otherwise `separate`: a real purchase whose revenue is lost in cleaning.
    """
    daily_counts = tables.orders.groupBy(*ORDER_DEDUP_KEYS).agg(
        F.min("order_id").alias("kept_order_id"), F.count("*").alias("n")
    )
    same_day_orders = materialize(
        join_dimension(
            tables.orders.drop("status"),
            daily_counts.filter("n > 1").drop("n"),
            list(ORDER_DEDUP_KEYS),
        )
    )
    fingerprints = _contents(
        tables.lines.join(same_day_orders, "order_id", "left_semi")
    )
    fingerprinted_orders = materialize(
        same_day_orders.join(fingerprints, "order_id", "left")
    )

    match_keys = [*ORDER_DEDUP_KEYS, "line_count", *FINGERPRINT_COLUMNS]
    first_orders = fingerprinted_orders.groupBy(match_keys).agg(
        F.min("order_id").alias("first")
    )
    is_duplicate = F.col("first") < F.col("order_id")
    return join_dimension(
        fingerprinted_orders.filter("order_id > kept_order_id"),
        first_orders,
        match_keys,
        "left",
    ).select(
        "order_id",
        *ORDER_DEDUP_KEYS,
        "kept_order_id",
        F.when(F.isnull("line_count"), "empty")
        .when(is_duplicate, "reentered")
        .otherwise("separate")
        .alias("verdict"),
        F.when(is_duplicate, F.col("first")).alias("copy_of"),
        zero_if_null("line_count").alias("line_count"),
        zero_if_null("net").cast(EXACT_DECIMAL_TYPE).alias("net_revenue"),
    )
