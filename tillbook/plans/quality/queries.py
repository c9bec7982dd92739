"""Entry points for profiles, audits and cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning as rules
from tillbook.plans.quality import (
    admission,
    cleaning,
    constraints,
    lifecycle,
    profile,
    reentries,
)
from tillbook.sources.outputs import Output
from tillbook.sources.tables import load_tables


def row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each stored table."""
    return profile.row_counts(load_tables(spark, source).stored())


def null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the null count of each stored table or feed column that contains nulls."""
    tables = load_tables(spark, source)
    return profile.null_profile(tables.stored() | tables.feeds())


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Count missing required values in the feeds, by column."""
    return constraints.check_not_null(load_tables(spark, source))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Count the duplicate keys and emails that would result from inserting the feeds."""
    return constraints.check_unique(load_tables(spark, source))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count foreign key violations in stored and incoming orders and lines."""
    return constraints.check_foreign_keys(load_tables(spark, source))


def check_domains(spark: SparkSession, source: str) -> DataFrame:
    """Count values that are too long, invalid for their type or not among the known codes."""
    return constraints.check_domains(load_tables(spark, source))


def check_stored_tables(spark: SparkSession, source: str) -> DataFrame:
    """Count not-null, length and uniqueness violations in the stored tables."""
    return constraints.check_stored_tables(load_tables(spark, source))


def stored_tables_admission(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the source rows that satisfy all constraints, and return the rejected keys with their reasons."""
    return admission.admit_tables(
        load_tables(spark, source), Output.for_job(spark, source, output)
    )


def customer_lifecycle_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find customers whose active flag, churn date, registration date and orders are inconsistent."""
    tables = load_tables(spark, source)
    return lifecycle.customer_lifecycle_audit(tables.customers, tables.orders)


def dedup_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return the first order per customer and day, with the number of duplicates removed."""
    return rules.dedup_orders(load_tables(spark, source).orders)


def reentered_orders(spark: SparkSession, source: str) -> DataFrame:
    """Classify each order dropped by deduplication as a duplicate entry, a separate purchase or empty."""
    return reentries.reentered_orders(load_tables(spark, source))


def validate_prices(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write lines with a positive price separately from the rest, and return all lines with a `verdict` column."""
    return cleaning.write_price_validation_results(
        load_tables(spark, source).lines, Output.for_job(spark, source, output)
    )


def cleaning_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned tables and quarantined rows, and return input, removed and output row counts per table."""
    return cleaning.write_cleaned_tables(
        load_tables(spark, source), Output.for_job(spark, source, output)
    )
