"""Helpers for sampling rows and passing input columns through an operator.

Input columns are nested in a `row` struct so that their names cannot collide with intermediate columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import materialize


def wrap_rows(df: DataFrame, **derived_cols: Column) -> DataFrame:
    """Nest all columns in a `row` struct, then add a `content` hash for deterministic ordering and `derived_cols`."""
    columns = {
        "row": F.struct("*"),
        "content": F.xxhash64(F.struct("*").cast("string")),
        **derived_cols,
    }
    return df.select([column.alias(name) for name, column in columns.items()])


def materialize_with_row_ids(df: DataFrame, **derived_cols: Column) -> DataFrame:
    """Apply `wrap_rows` with a `row_id` that is unique even for duplicates. Materialize so retries keep the ids."""
    return materialize(
        wrap_rows(df, row_id=F.monotonically_increasing_id(), **derived_cols), "zstd"
    )


def unwrap_rows(wrapped_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the original columns followed by `extra_cols`, which replace any columns with the same name."""
    original_cols = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return wrapped_df.select(
        *[F.col("row")[name].alias(name) for name in original_cols], *extra_cols
    )


def sample_rows(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return the `sample_size` rows with the lowest hashes, a uniform sample that is independent of partitioning.

    Prefilter to about twice the sample size so that each task does not have to emit `sample_size` rows.
    """
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash)
        .limit(sample_size)
    )
