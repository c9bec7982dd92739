"""Validation of incoming records before they are written to a stored table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import (
    is_malformed,
    is_omitted,
    parse_field_with_default,
)
from tillbook.model import TABLES, Field
from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import join_dimension, filter_by_keys
from tillbook.operators.records import ORPHAN, deduplicate_records
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables


def validate_feed(
    feed: DataFrame, validation_error: Column, parent_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Deduplicate raw records and add a rejection `reason`: `validation_error` if set, else `orphan`, or null if valid.

    `parent_ids` maps each foreign key column to its distinct allowed ids.
    """
    records = deduplicate_records(feed).withColumn("reason", validation_error)
    for foreign_key, ids in parent_ids.items():
        parents = filter_by_keys(ids, feed, foreign_key).select(
            foreign_key, F.lit(True).alias("has_parent")
        )
        records = join_dimension(records, parents, foreign_key, "left")
        orphan_reason = F.when(F.col("has_parent").isNull(), ORPHAN)
        records = records.withColumn(
            "reason", F.coalesce("reason", orphan_reason)
        ).drop("has_parent")
    return materialize(records.select(*feed.columns, "reason"))


def _value_origin(field: Field) -> Column:
    return (
        F.when(is_omitted(field), "default")
        .when(F.col(field.name).isNull(), "explicit_null")
        .when(is_malformed(field), "malformed")
        .otherwise("given")
    )


def apply_defaults(tables: Tables) -> DataFrame:
    """Return the resolved value and its `origin` for each incoming record and each column that has a default."""
    return union_by_name(
        tables[table.feed]
        .select("record_id", field.name)
        .distinct()
        .select(
            F.lit(table.feed).alias("table_name"),
            "record_id",
            _value_origin(field).alias("origin"),
            parse_field_with_default(field).alias(field.name),
        )
        for table in TABLES
        for field in table.fields
        if field.default is not None
    )
