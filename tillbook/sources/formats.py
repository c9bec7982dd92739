"""Read and write Parquet, CSV and JSON files with lossless round trips.

CSV follows RFC 4180 with line feeds between records. A null is an empty field and an empty string is `""`.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tillbook.functions.parsing import strict_cast

FORMATS = ("parquet", "csv", "json")

# Multiline CSV files are not splittable, so reads are parallelized only across files.
CSV_ROWS_PER_FILE = 250_000

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_DIALECT | {"maxRecordsPerFile": CSV_ROWS_PER_FILE},
    "json": {"ignoreNullFields": False},
}


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )


def write_files(
    df: DataFrame,
    path: str,
    file_format: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write `df` as a directory of files in one of `FORMATS`."""
    _check_format(file_format)
    writer = df.write.options(
        **_WRITE_OPTIONS[file_format], partitionOverwriteMode="static"
    )
    writer.save(path, file_format, mode, list(partition_by) or None)


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read files with an explicit schema. A record that does not match the schema fails the job that reads it."""
    _check_format(file_format)
    if file_format == "csv":
        return _read_csv(spark, path, schema)
    return (
        spark.read.format(file_format)
        .schema(schema)
        .option("mode", "FAILFAST")
        .load(path)
    )


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # Spark's CSV reader would turn 12.345 into 12.35 and 7,5 into 75, so decimals are parsed here instead.
    decimals = {
        field.name: _parse_exact_decimal(field)
        for field in schema
        if isinstance(field.dataType, DecimalType)
    }
    read_schema = StructType(
        [
            StructField(field.name, StringType()) if field.name in decimals else field
            for field in schema
        ]
    )
    # An unquoted empty field always reads as null. A unique null marker prevents `""` from also being read as null.
    null_marker = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(
        path, read_schema, nullValue=null_marker, dateFormat="yyyy-MM-dd"
    ).withColumns(decimals)


def _parse_exact_decimal(field: StructField) -> Column:
    raw_value = F.col(field.name)
    error_msg = F.concat(
        F.lit(f"{field.name} is not a {field.dataType.simpleString()}: "), raw_value
    )
    return F.when(
        raw_value.isNotNull(),
        F.coalesce(strict_cast(field.name, field.dataType), F.raise_error(error_msg)),
    )
