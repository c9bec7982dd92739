"""Validate, parse and deduplicate raw feed records. All functions also support streaming DataFrames."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import (
    is_malformed,
    is_missing,
    parse_field_with_default,
)
from tillbook.model import Table

MISSING = "missing"
MALFORMED = "malformed"
NO_ID = "no_id"
ORPHAN = "orphan"


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def validation_error(table: Table) -> Column:
    """Return a raw record's validation error, or null if it is valid. `missing` takes precedence over `malformed`.

    A record without a primary key is valid: it is treated as a request for a new id.
    """
    has_missing = any_of(
        is_missing(field) for field in table.attributes if field.required
    )
    has_malformed = any_of(
        is_malformed(field) for field in table.attributes if not field.is_id
    )
    return F.when(has_missing, MISSING).when(has_malformed, MALFORMED)


def version_validation_error(table: Table) -> Column:
    """Return the validation error for a raw record used as a row version, which also requires a primary key."""
    return F.coalesce(validation_error(table), F.when(F.col(table.key).isNull(), NO_ID))


def typed_columns(table: Table) -> list[Column]:
    """Return expressions that parse a raw record into the table's columns, with defaults applied."""
    return [parse_field_with_default(field).alias(field.name) for field in table.fields]


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of a record, which are identical in all columns."""
    return records.distinct()


def parse_valid_records(feed: DataFrame, table: Table) -> DataFrame:
    """Parse a feed's valid records into typed columns. Duplicates are not removed."""
    return feed.filter(validation_error(table).isNull()).select(
        "record_id", "sent_at", *typed_columns(table)
    )


def parse_row_versions(feed: DataFrame, table: Table) -> DataFrame:
    """Parse the valid records that have a primary key into typed columns. Duplicates are not removed."""
    return parse_valid_records(feed.filter(F.col(table.key).isNotNull()), table)


def latest_struct(*columns: str) -> Column:
    """Aggregate to a struct of `columns` from the latest record by `sent_at`, breaking ties by highest `record_id`."""
    return F.max_by(F.struct(*columns), F.struct("sent_at", "record_id"))


def get_latest_versions(versions: DataFrame, *keys: str) -> DataFrame:
    """Return the latest version of each key. Partial aggregation reduces frequently updated keys before the shuffle."""
    value_columns = [name for name in versions.columns if name not in keys]
    return (
        versions.groupBy(*keys)
        .agg(latest_struct(*value_columns).alias("latest"))
        .select(*keys, "latest.*")
    )
