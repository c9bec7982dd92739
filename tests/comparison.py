"""Helpers for comparing Spark results against equivalent DuckDB queries."""

import math
import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillbook.model import SCHEMAS

_TYPE_CATEGORIES = {
    "list": r"^array|\[\]$",
    "whole number": "int",
    "exact number": "decimal",
    "inexact number": "double",
    "text": "string|varchar",
    "truth value": "boolean",
    "moment": "timestamp",
    "day": "date",
}


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each table found in `source_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source_dir, f"{name}.parquet")
        if path.exists():
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{files}', hive_partitioning = false)"
            )
    return connection


def run_query(source_dir: str, sql: str) -> list[tuple]:
    with connect(source_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort by non-float columns first so that floating-point rounding differences cannot reorder rows."""
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    sort_indices = sorted(
        range(len(rows[0]) if rows else 0), key=float_indices.__contains__
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order. Floats use a 1e-9 tolerance; other values must match exactly."""
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _get_type_category(type_name: str) -> str:
    """Return the category of a Spark or DuckDB type, ignoring width, which may differ between the engines."""
    return next(
        category
        for category, pattern in _TYPE_CATEGORIES.items()
        if re.search(pattern, type_name, re.IGNORECASE)
    )


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> int:
    """Assert that column names, type categories and rows match a query over `source_dir`. Return the row count."""
    with connect(source_dir) as connection:
        result = connection.sql(sql)
        assert df.columns == list(result.columns), f"{df.columns} != {result.columns}"
        for (name, spark_type), duckdb_type in zip(df.dtypes, result.types):
            assert _get_type_category(spark_type) == _get_type_category(
                str(duckdb_type)
            ), f"{name} is {spark_type}, not {duckdb_type}"
        expected = result.fetchall()
    assert_same_rows(collect_rows(df), expected)
    return len(expected)


def read_parquet_rows(dataset_dir: Path) -> list[tuple]:
    """Read a dataset's Parquet files with DuckDB as an independent reader, excluding partition columns."""
    return duckdb.sql(
        f"FROM read_parquet('{dataset_dir}/**/*.parquet', hive_partitioning = false)"
    ).fetchall()


def capture_explain_output(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After `collect`, this is the final adaptive query execution (AQE) plan."""
    return capture_explain_output(df).split("== Initial Plan ==")[0]


def find_table_scans(table: str, *plans: str) -> list[str]:
    """Return the FileScan nodes that read `table` in the given physical plans."""
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}" in line
    ]
