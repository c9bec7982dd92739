"""Insert-only loading of the feeds. Enforces the declared table constraints and never modifies existing rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.model import TABLES, Table
from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import filter_by_keys
from tillbook.operators.records import validation_error, typed_columns
from tillbook.operators.running import assign_ids
from tillbook.parallel import run_concurrently
from tillbook.plans.loading.keys import find_free_id_range_start, get_used_ids
from tillbook.plans.loading.screening import validate_feed
from tillbook.sources.outputs import Output
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

INSERTED = "inserted"
DUPLICATE = "duplicate"


def _resolve_duplicates(
    validated: DataFrame, table: Table, existing: DataFrame
) -> DataFrame:
    """Enforce unique constraints: each new value is allowed only on the valid record with the lowest `record_id`.

    First occurrences are joined back on `record_id` to avoid skew when many records share a value.
    """
    valid_records = validated.filter(F.col("reason").isNull())
    records = validated
    for column in [field.name for field in table.fields if field.unique]:
        first_occurrences = valid_records.groupBy(column).agg(
            F.min("record_id").alias("record_id")
        )
        conflicts = filter_by_keys(
            existing if column == table.key else existing.select(column).distinct(),
            valid_records,
            column,
        )
        retained_ids = first_occurrences.join(conflicts, column, "left_anti").select(
            "record_id", F.lit(True).alias("is_owner")
        )
        duplicate_reason = F.when(
            F.col(column).isNotNull() & F.col("is_owner").isNull(), DUPLICATE
        )
        records = records.join(retained_ids, "record_id", "left").withColumn(
            "reason", F.coalesce("reason", duplicate_reason)
        )
        records = records.drop("is_owner")
    return records.withColumn("outcome", F.coalesce("reason", F.lit(INSERTED))).drop(
        "reason"
    )


def _classify_records(
    tables: Tables, table: Table, decided: dict[Table, DataFrame]
) -> DataFrame:
    """Add an `outcome` to each feed record. Foreign keys may reference existing rows or accepted ones in `decided`."""

    def get_post_load_ids(parent: Table) -> DataFrame:
        inserted_ids = (
            decided[parent]
            .filter(F.col("outcome") == INSERTED)
            .select(parent.key)
            .dropna()
        )
        return tables[parent.name].select(parent.key).union(inserted_ids)

    parent_ids = {
        field.name: get_post_load_ids(field.references) for field in table.foreign_keys
    }
    validated = validate_feed(tables[table.feed], validation_error(table), parent_ids)
    return materialize(_resolve_duplicates(validated, table, tables[table.name]))


def _insert(
    tables: Tables, table: Table, records: DataFrame, output: Output
) -> DataFrame:
    """Write one table and its quarantined records, and return its load log entries."""
    key = F.col(table.key)
    rejected = records.filter(F.col("outcome") != INSERTED)
    accepted = records.filter(F.col("outcome") == INSERTED).select(
        "record_id", "outcome", *typed_columns(table)
    )
    first_id = find_free_id_range_start(get_used_ids(tables, table))
    with_generated_ids = assign_ids(
        accepted.filter(key.isNull()), table.key, ["record_id"], first_id
    )
    new_rows = accepted.filter(key.isNotNull()).unionByName(with_generated_ids)
    run_concurrently(
        output.spark,
        lambda: output.write(
            table.name,
            union_by_name([tables[table.name], new_rows]).select(table.columns),
        ),
        lambda: output.quarantine.write(table.feed, rejected),
    )
    log = union_by_name(
        [
            new_rows.withColumn("row_id", key).drop(*table.columns),
            rejected.select("record_id", "outcome"),
        ]
    )
    return log.select(
        F.lit(table.name).alias("table_name"), "record_id", "outcome", "row_id"
    )


def _load_in_dependency_order(
    tables: Tables,
    waiting: Sequence[Table],
    decided: dict[Table, DataFrame],
    output: Output,
) -> list[DataFrame]:
    """Validate tables whose parents are already validated, then write them while processing their children."""
    if not waiting:
        return []
    ready = [
        table
        for table in waiting
        if all(field.references in decided for field in table.foreign_keys)
    ]
    classified = run_concurrently(
        output.spark,
        *[partial(_classify_records, tables, table, decided) for table in ready],
    )
    decided = decided | dict(zip(ready, classified))
    downstream_logs, *logs = run_concurrently(
        output.spark,
        partial(
            _load_in_dependency_order,
            tables,
            [table for table in waiting if table not in ready],
            decided,
            output,
        ),
        *[partial(_insert, tables, table, decided[table], output) for table in ready],
    )
    return logs + downstream_logs


def load_database(tables: Tables, output: Output) -> DataFrame:
    """Write the four tables with accepted records appended, and write rejected records under `quarantine/`.

    Records without an id get an unused, unreferenced one, so they cannot match an orphaned foreign key.
    Returns the written `load_log`: each record's outcome and, if it was inserted, its row id.
    """
    return output.write(
        "load_log", union_by_name(_load_in_dependency_order(tables, TABLES, {}, output))
    )
