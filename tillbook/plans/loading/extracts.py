"""Load the four tables from CSV extracts. Each `<table>.csv` is a file or a directory of files with headers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.model import TABLES, Field, Table
from tillbook.plans.quality.profile import column_profile
from tillbook.sources.formats import read_files
from tillbook.sources.outputs import Output
from tillbook.sources.tables import table_path


def _enforce_not_null(field: Field, table: Table) -> Column:
    if not field.required:
        return F.col(field.name)
    return F.coalesce(
        field.name, F.raise_error(f"{table.name}.{field.name} is required")
    ).alias(field.name)


def read_extract(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a typed extract. A wrong header or field count, malformed value or null required field fails the job."""
    df = read_files(spark, table_path(location, table.name, "csv"), "csv", table.schema)
    return df.select([_enforce_not_null(field, table) for field in table.fields])


def load_extracts(location: str, output: Output) -> DataFrame:
    """Write the four extracts as typed tables and return a column profile of the loaded data."""
    extracts = {
        table.name: read_extract(output.spark, location, table) for table in TABLES
    }
    return column_profile(output.write_all(extracts))
