"""Ingestion of file-based tables, enforcing the constraints that a database normally would."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import is_malformed
from tillbook.model import TABLES, Table
from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import join_dimension
from tillbook.operators.records import ORPHAN, any_of
from tillbook.parallel import run_concurrently
from tillbook.sources.outputs import Output
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

TOO_LONG = "too_long"
PARENT_REJECTED = "parent_rejected"


def _check_integrity(tables: Tables) -> None:
    """Raise on nulls in required columns or duplicate keys, as either means the whole extract is unreliable."""
    violation_counts = union_by_name(
        tables[table.name].agg(
            F.lit(table.name).alias("name"),
            F.count_if(
                any_of(F.isnull(field.name) for field in table.fields if field.required)
            ).alias("incomplete"),
            (F.count(table.key) - F.count_distinct(table.key)).alias("repeated"),
        )
        for table in TABLES
    )
    if failures := violation_counts.filter("incomplete + repeated > 0").collect():
        template = "{name} has {incomplete} rows without a required value and {repeated} repeated keys"
        raise ValueError(
            "; ".join(template.format(**failure.asDict()) for failure in failures)
        )


def _find_rejected_rows(
    tables: Tables, table: Table, parent_rejections: dict[Table, DataFrame]
) -> DataFrame:
    """Return the key and first rejection `reason` of each rejected row."""
    reason = F.col("reason")
    is_too_long = any_of(
        is_malformed(field) for field in table.fields if field.max_length
    )
    df = tables[table.name].withColumn("reason", F.when(is_too_long, TOO_LONG))
    for name in (field.name for field in table.attributes if field.unique):
        by_value = df.filter(reason.isNull()).groupBy(name)
        value_counts = by_value.agg(
            F.min(table.key).alias("first"), F.count("*").alias("n")
        )
        df = join_dimension(df, value_counts.filter("n > 1").drop("n"), name, "left")
        duplicate_reason = F.when(
            F.col(table.key) > F.col("first"), f"duplicate_{name}"
        )
        df = df.withColumn("reason", F.coalesce(reason, duplicate_reason)).drop("first")

    accepted_flags = [f"{field.name}_accepted" for field in table.foreign_keys]
    for field, flag in zip(table.foreign_keys, accepted_flags):
        parent = field.references
        parent_status = (
            tables[parent.name]
            .select(parent.key)
            .join(parent_rejections[parent], parent.key, "left")
        )
        df = join_dimension(
            df,
            parent_status.select(parent.key, reason.isNull()).toDF(field.name, flag),
            field.name,
            "left",
        )
    is_orphan = any_of(map(F.isnull, accepted_flags))
    has_rejected_parent = any_of(~F.col(flag) for flag in accepted_flags)
    foreign_key_reason = F.when(is_orphan, ORPHAN).when(
        has_rejected_parent, PARENT_REJECTED
    )
    return df.select(
        table.key, F.coalesce(reason, foreign_key_reason).alias("reason")
    ).dropna(subset="reason")


def admit_tables(tables: Tables, output: Output) -> DataFrame:
    """Write rows that satisfy all constraints, quarantine the rest, and return the rejected keys with their reasons.

    A row is rejected if a string is too long, its email duplicates that of a lower id, or a parent is missing or
    rejected. Rejections therefore cascade from a customer to their orders and lines. A null in a required column
    or a duplicate key fails the job before anything is written.
    """
    _check_integrity(tables)
    rejected: dict[Table, DataFrame] = {}
    for table in TABLES:
        rejected[table] = materialize(_find_rejected_rows(tables, table, rejected))

    def join_rejected_keys(how: str) -> dict[str, DataFrame]:
        return {
            table.name: tables[table.name].join(keys, table.key, how)
            for table, keys in rejected.items()
        }

    run_concurrently(
        output.spark,
        lambda: output.write_all(join_rejected_keys("left_anti")),
        lambda: output.quarantine.write_all(join_rejected_keys("inner")),
    )
    return union_by_name(
        keys.select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_id"),
            "reason",
        )
        for table, keys in rejected.items()
    )
