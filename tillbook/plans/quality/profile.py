"""Table profiling: row counts, null counts and distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillbook.functions.money import total
from tillbook.operators.frames import build_dimension_grid, union_by_name


def null_cells(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the total null count across `columns`."""
    return F.count("*") * len(columns) - sum(F.count(name) for name in columns)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count and table row count for each column that contains nulls."""

    def count_nulls(name: str, df: DataFrame) -> DataFrame:
        null_count_exprs = [
            f"count_if(`{column}` IS NULL) AS `{column}`" for column in df.columns
        ]
        summary = df.selectExpr(*null_count_exprs, "count(*) AS row_count").withColumn(
            "table_name", F.lit(name)
        )
        return summary.unpivot(
            ["table_name", "row_count"], None, "column_name", "null_count"
        )

    null_counts = union_by_name(count_nulls(name, df) for name, df in tables.items())
    return null_counts.filter(F.col("null_count") > 0).select(
        "table_name", "column_name", "null_count", "row_count"
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    string_df = df.select([F.col(column).cast("string") for column in df.columns])
    value_counts = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    all_columns = build_dimension_grid(df.sparkSession, column_name=df.columns)
    by_column = union_by_name([value_counts, all_columns]).groupBy(
        F.lit(name).alias("table_name"), "column_name"
    )
    return by_column.agg(
        total("count").alias("row_count"),
        total("count", where=F.col("value").isNull()).alias("null_count"),
        F.count("value").alias("distinct_values"),
        F.when(
            F.col("column_name").isin(string_columns),
            total(F.char_length("value") * F.col("count")),
        ).alias("text_length"),
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus total length in code points for strings."""
    return union_by_name(_profile_table(name, df) for name, df in tables.items())
