"""Audits of the constraints declared in `tillbook.model`, which Parquet files do not enforce.

Each audit returns one row per constraint, with 0 violations if the constraint is satisfied. Records that were
delivered more than once are counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.functions.parsing import is_malformed, is_missing
from tillbook.model import TABLES, Field, Table
from tillbook.operators.frames import union_by_name
from tillbook.operators.records import any_of, deduplicate_records
from tillbook.sources.tables import Tables

# (column name, rule name, predicate that is true when a row violates the rule)
Check = tuple[str, str, Column]


def _aggregate_column_metrics(
    table_name: str, df: DataFrame, metrics: list[tuple[str, dict[str, Column]]]
) -> DataFrame:
    """Compute named aggregates for many columns in one pass, and return a row for each (column, aggregates) pair."""
    metric_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            *[value.alias(name) for name, value in aggregates.items()],
        )
        for column, aggregates in metrics
    ]
    summary = df.agg(F.array(metric_structs).alias("findings"))
    return summary.select(F.lit(table_name).alias("table_name"), F.inline("findings"))


def _count_feed_violations(
    tables: Tables, table: Table, checks: list[Check]
) -> DataFrame:
    """Count feed violations per check, shuffling only the ids and flags of invalid records for deduplication."""
    flags = [f"{column}_{rule}" for column, rule, _ in checks]
    flagged = tables[table.feed].select(
        "record_id",
        *[
            is_violation.alias(flag)
            for flag, (_, _, is_violation) in zip(flags, checks)
        ],
    )
    invalid_records = flagged.filter(any_of(map(F.col, flags))).distinct()

    def build_metrics(flag: str, rule: str) -> dict[str, Column]:
        first_record_id = F.min(F.when(F.col(flag), F.col("record_id")))
        return {
            "rule": F.lit(rule),
            "violations": F.count_if(flag),
            "first_record_id": first_record_id,
        }

    metrics = [
        (column, build_metrics(flag, rule))
        for flag, (column, rule, _) in zip(flags, checks)
    ]
    return _aggregate_column_metrics(table.feed, invalid_records, metrics)


def _count_stored_violations(
    tables: Tables, table: Table, checks: list[Check]
) -> DataFrame:
    metrics = [
        (column, {"rule": F.lit(rule), "violations": F.count_if(is_violation)})
        for column, rule, is_violation in checks
    ]
    return _aggregate_column_metrics(table.name, tables[table.name], metrics)


def check_not_null(tables: Tables) -> DataFrame:
    """Count incoming records missing a required value, and report the lowest such `record_id` for debugging."""

    def build_checks(table: Table) -> list[Check]:
        return [
            (field.name, "not_null", is_missing(field))
            for field in table.attributes
            if field.required
        ]

    return union_by_name(
        _count_feed_violations(tables, table, build_checks(table)) for table in TABLES
    )


def _is_unknown_code(field: Field) -> Column:
    return ~F.col(field.name).isin(*field.codes)


def _domain_checks(table: Table) -> list[Check]:
    text_fields = [field for field in table.fields if not field.is_id]
    format_checks = [
        (field.name, "length" if field.max_length else "type", is_malformed(field))
        for field in text_fields
    ]
    code_checks = [
        (field.name, "value_set", ~is_missing(field) & _is_unknown_code(field))
        for field in text_fields
        if field.codes
    ]
    return format_checks + code_checks


def check_domains(tables: Tables) -> DataFrame:
    """Count length and type violations in the feeds, and unknown codes in both feeds and stored tables."""
    audits = [
        _count_feed_violations(tables, table, _domain_checks(table)).drop(
            "first_record_id"
        )
        for table in TABLES
    ]
    for table in TABLES:
        if checks := [
            (field.name, "value_set", _is_unknown_code(field))
            for field in table.fields
            if field.codes
        ]:
            audits.append(_count_stored_violations(tables, table, checks))
    return union_by_name(audits)


def _count_unique_violations(table: Table, field: Field, df: DataFrame) -> DataFrame:
    duplicates = (
        df.dropna(subset=field.name)
        .groupBy(field.name)
        .count()
        .filter(F.col("count") > 1)
    )
    metrics = {
        "rule": F.lit("unique"),
        "violations": total(F.col("count") - 1),
        "clashing_values": F.count("*"),
    }
    return _aggregate_column_metrics(table.name, duplicates, [(field.name, metrics)])


def check_unique(tables: Tables) -> DataFrame:
    """Count the duplicate keys and emails that would result from inserting every incoming record as is."""

    def union_stored_and_incoming(table: Table, field: Field) -> DataFrame:
        incoming = deduplicate_records(
            tables[table.feed].select("record_id", field.name)
        )
        return union_by_name([tables[table.name].select(field.name), incoming]).filter(
            ~is_missing(field)
        )

    return union_by_name(
        _count_unique_violations(table, field, union_stored_and_incoming(table, field))
        for table in TABLES
        for field in table.fields
        if field.unique
    )


def check_stored_tables(tables: Tables) -> DataFrame:
    """Count not-null, length and uniqueness violations in the stored tables.

    The reports assume that keys are unique and required values are present, so run this on tables from a new source.
    """
    audits = []
    for table in TABLES:
        checks = [
            (field.name, "not_null", F.isnull(field.name))
            for field in table.fields
            if field.required
        ]
        checks += [
            (field.name, "length", is_malformed(field))
            for field in table.fields
            if field.max_length
        ]
        audits.append(_count_stored_violations(tables, table, checks))
        audits += [
            _count_unique_violations(table, field, tables[table.name])
            for field in table.fields
            if field.unique
        ]
    return union_by_name(audits).drop("clashing_values")


def _count_orphans(
    table_name: str, child_df: DataFrame, column: str, parent_ids: DataFrame
) -> DataFrame:
    """Count orphaned rows, aggregating by id first so that hot keys such as best sellers do not skew the join."""
    orphan_counts = (
        child_df.dropna(subset=column)
        .groupBy(column)
        .count()
        .join(parent_ids.toDF(column), column, "left_anti")
    )
    metrics = {
        "rule": F.lit("foreign_key"),
        "violations": total("count"),
        "missing_ids": F.count("*"),
    }
    return _aggregate_column_metrics(table_name, orphan_counts, [(column, metrics)])


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Count rows that reference a nonexistent customer, order or product, and the distinct missing ids.

    A stored row must have a stored parent. An incoming record may reference a stored or incoming parent.
    """
    audits = []
    for table in TABLES:
        for field in table.foreign_keys:
            parent = field.references
            stored_ids = tables[parent.name].select(parent.key)
            known_ids = stored_ids.union(
                tables[parent.feed].select(parent.key).distinct()
            )
            records = deduplicate_records(
                tables[table.feed].select("record_id", field.name)
            )
            audits.append(
                _count_orphans(table.name, tables[table.name], field.name, stored_ids)
            )
            audits.append(_count_orphans(table.feed, records, field.name, known_ids))
    return union_by_name(audits)
