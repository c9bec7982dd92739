"""Streaming validation, deduplication and joins for the order and line feeds, backed by Spark's state store."""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import (
    EXACT_DECIMAL_TYPE,
    line_sum,
    net_revenue,
    zero_if_null,
)
from tillbook.functions.periods import timestamp_ntz_to_micros
from tillbook.model import LINES, ORDERS
from tillbook.operators.cleaning import ORDER_DEDUP_KEYS, has_valid_price
from tillbook.operators.frames import union_by_name
from tillbook.operators.records import (
    validation_error,
    latest_struct,
    parse_row_versions,
    parse_valid_records,
    typed_columns,
    version_validation_error,
)
from tillbook.streaming.live_table import LiveTable
from tillbook.streaming.runner import StreamRun


def deduplicate_stream(
    stream_df: DataFrame, key_columns: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    Streaming `dropDuplicates` does no map-side aggregation before its shuffle, so a producer stuck in a retry loop
    would overload one task. To limit this skew, each Arrow batch is first deduplicated by `record_id`.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(
                np.unique(batch["record_id"].to_numpy(), return_index=True)[1]
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_columns)
    )


def latest_orders(order_feed: DataFrame) -> DataFrame:
    """Return each order's latest valid version and its `versions` count, regardless of arrival order."""
    return (
        deduplicate_stream(parse_row_versions(order_feed, ORDERS))
        .groupBy("order_id")
        .agg(
            latest_struct("customer_id", "order_date", "status", "sent_at").alias(
                "latest"
            ),
            F.count("*").alias("versions"),
        )
        .select("order_id", "latest.*", "versions")
    )


def rejected_orders(order_feed: DataFrame) -> DataFrame:
    """Return deduplicated records that fail validation or lack an order ID, with the rejection `reason`."""
    return deduplicate_stream(
        order_feed.withColumn("reason", version_validation_error(ORDERS)).dropna(
            subset="reason"
        )
    )


def first_orders_per_day(order_feed: DataFrame) -> DataFrame:
    """Return the lowest order ID per customer and day, with the number of duplicate orders removed."""
    return (
        deduplicate_stream(
            parse_row_versions(order_feed, ORDERS).drop("sent_at", "status"),
            [*ORDER_DEDUP_KEYS, "order_id"],
        )
        .groupBy(*ORDER_DEDUP_KEYS)
        .agg(
            F.min("order_id").alias("order_id"),
            (F.count("*") - 1).alias("duplicates_removed"),
        )
    )


def hourly_intake(line_feed: DataFrame) -> DataFrame:
    """Aggregate deliveries, distinct records, rejects and the net value of valid lines by `sent_at` hour."""
    distinct_records = deduplicate_stream(line_feed).select(
        "sent_at",
        validation_error(LINES).isNull().alias("is_sound"),
        *typed_columns(LINES)
    )
    deliveries = line_feed.select("sent_at")
    is_valid = F.col("is_sound")
    hour_start = F.window("sent_at", "1 hour").start
    return (
        union_by_name([distinct_records, deliveries])
        .withColumn("hour_start", hour_start)
        .groupBy("hour_start")
        .agg(
            F.count_if(is_valid.isNull()).alias("deliveries"),
            F.count(is_valid).alias("records"),
            F.count_if(~is_valid).alias("unsound"),
            F.count_if(is_valid & ~has_valid_price()).alias("invalid_prices"),
            zero_if_null(line_sum(where=is_valid & has_valid_price())).alias(
                "net_value"
            ),
        )
    )


def matched_lines(
    line_feed: DataFrame,
    order_feed: DataFrame,
    tolerance: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Join each valid line to every valid version of its order sent at most `tolerance` before or after it.

    The join key includes a time bucket, so a line is only compared with versions close in time. All records for one
    order and bucket go to the same task. Buckets are `2 * tolerance` wide, so a version's window overlaps exactly two.
    """
    tolerance_us = tolerance // timedelta(microseconds=1)
    if tolerance_us <= 0:
        raise ValueError("within must be a positive length of time")

    def floor_to_bucket(micros: Column) -> Column:
        return micros - F.pmod(micros, 2 * tolerance_us)

    lines = deduplicate_stream(parse_valid_records(line_feed, LINES)).select(
        F.col("record_id").alias("line_record_id"),
        "order_id",
        net_revenue().cast(EXACT_DECIMAL_TYPE).alias("net_revenue"),
        timestamp_ntz_to_micros("sent_at").alias("line_sent"),
    )
    orders = deduplicate_stream(parse_row_versions(order_feed, ORDERS)).select(
        F.col("record_id").alias("order_record_id"),
        *ORDERS.columns,
        timestamp_ntz_to_micros("sent_at").alias("order_sent")
    )
    line_sent = F.col("line_sent")
    order_sent = F.col("order_sent")
    orders = orders.withColumn(
        "slot",
        F.explode(
            F.array(
                floor_to_bucket(order_sent - tolerance_us),
                floor_to_bucket(order_sent + tolerance_us),
            )
        ),
    )
    joined_df = lines.withColumn("slot", floor_to_bucket(line_sent)).join(
        orders, ["order_id", "slot"]
    )
    return joined_df.filter(F.abs(line_sent - order_sent) <= tolerance_us).select(
        "line_record_id", "order_record_id", *ORDERS.columns, "net_revenue"
    )


def start_upsert_stream(
    run: StreamRun,
    name: str,
    agg_df: DataFrame,
    *key_columns: str,
    partition: str = "0"
) -> LiveTable:
    """Start a query that upserts each micro-batch's updated aggregate rows into the table `name`."""
    table = LiveTable(run.output, name, agg_df.schema, key_columns, partition)
    run.start(name, agg_df.writeStream.outputMode("update").foreachBatch(table.upsert))
    return table
