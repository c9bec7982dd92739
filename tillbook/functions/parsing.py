"""Strict parsing of feed strings into their declared types.

Spark's casts are too lenient for financial data: they trim whitespace, round `12.345` and accept `1e3` or `2025-2-7`.
These functions validate each value against its type's expected format before casting it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
)

from tillbook.model import Field


def _get_format_pattern(data_type: DataType) -> str:
    match data_type:
        case BooleanType():
            return "true|false|1|0"
        case DateType():
            return "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"
        case IntegerType():
            return "-?[0-9]+"
        case DecimalType(precision=precision, scale=scale):
            fraction = rf"(\.[0-9]{{1,{scale}}})?" if scale else ""
            return f"-?[0-9]{{1,{max(precision - scale, 1)}}}{fraction}"
    raise TypeError(f"no text form is defined for {data_type.simpleString()}")


def strict_cast(column: str, data_type: DataType) -> Column:
    """Cast a string column to `data_type`, returning null for malformed or out-of-range values."""
    matches_format = rf"`{column}` RLIKE r'\A(?:{_get_format_pattern(data_type)})\z'"
    return F.expr(
        f"if({matches_format}, try_cast(`{column}` AS {data_type.simpleString()}), NULL)"
    )


def parse_field(field: Field) -> Column:
    """Parse a feed column into its declared type, returning null for null, omitted or invalid values."""
    if field.is_id:
        return F.col(field.name)
    if isinstance(field.data_type, StringType):
        return F.expr(
            f"if(char_length({field.name}) BETWEEN 1 AND {field.max_length}, {field.name}, NULL)"
        )
    return strict_cast(field.name, field.data_type)


def is_omitted(field: Field) -> Column:
    """Check whether the value was omitted, which feeds encode as an empty string."""
    return F.expr(f"{field.name} <=> ''")


def is_missing(field: Field) -> Column:
    """Check whether the value is null or omitted."""
    return (
        F.isnull(field.name)
        if field.is_id
        else F.expr(f"coalesce({field.name}, '') = ''")
    )


def is_malformed(field: Field) -> Column:
    """Check whether the value is present but violates the declared type or length."""
    return ~is_missing(field) & parse_field(field).isNull()


def parse_field_with_default(field: Field) -> Column:
    """Parse a feed column, filling omitted values with the declared default. Explicit nulls are preserved."""
    if field.default is None:
        return parse_field(field)
    return F.when(
        is_omitted(field), F.lit(field.default).cast(field.data_type)
    ).otherwise(parse_field(field))
