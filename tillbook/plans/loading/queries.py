"""Entry points for loading, merging and laying out the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import growth_pct
from tillbook.model import REPORT_YEAR
from tillbook.plans.loading import (
    extracts,
    inserts,
    keys,
    monthly_view,
    prices,
    screening,
    warehouse,
)
from tillbook.plans.reports.queries import league_tables, monthly_revenue, run_view_sql
from tillbook.plans.reports.sales import year_column
from tillbook.sources.layout import DATABASE
from tillbook.sources.outputs import Output
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import load_tables


def database_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Insert the feeds with defaults and new ids, quarantine constraint violations, and return the load log."""
    return inserts.load_database(
        load_tables(spark, source), Output.for_job(spark, source, output)
    )


def csv_load(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Load `<table>.csv` extracts into typed tables and return a per-column load summary."""
    return extracts.load_extracts(source, Output.for_job(spark, source, output))


def warehouse_layout(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Write partitioned, bucketed and sorted catalog tables, and return counts read back from them."""
    stored = warehouse.write_layout(
        load_tables(spark, source), Output.for_job(spark, source, output), database
    )
    return warehouse.layout_inventory(stored)


def warehouse_reports(
    spark: SparkSession, source: str, output: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Write the warehouse layout to `output`, then run `league_tables` with that directory as its only source."""
    target = Output.for_job(spark, source, output)
    warehouse.write_layout(load_tables(spark, source), target)
    return league_tables(spark, target.location, year)


def apply_defaults(spark: SparkSession, source: str) -> DataFrame:
    """Return the active flags, statuses and discounts of incoming records, with defaults for omitted values."""
    return screening.apply_defaults(load_tables(spark, source))


def assign_ids(spark: SparkSession, source: str) -> DataFrame:
    """Assign consecutive keys from 1 to orders and their lines, preserving the foreign key relationship."""
    tables = load_tables(spark, source)
    return keys.renumber_orders(tables.orders, tables.lines)


def monthly_revenue_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the monthly revenue view, refresh months with order corrections, and return before and after values."""
    return monthly_view.restate_monthly_revenue(
        load_tables(spark, source), Output.for_job(spark, source, output)
    )


def monthly_view_store(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the monthly revenue view to `output`, partitioned by month, and return it."""
    return monthly_view.write_view(
        monthly_revenue(spark, source), Output.for_job(spark, source, output)
    )


def monthly_view_update(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Refresh the months affected by order corrections in the existing view at `output`, and return the view."""
    tables = load_tables(spark, source)
    corrections = monthly_view.get_order_corrections(tables)
    return monthly_view.refresh_view(
        tables, corrections, Output.for_job(spark, source, output)
    )


def stored_view_sql(
    spark: SparkSession, source: str, output: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Write and refresh the monthly view, and return its year-on-year report before and after the refresh."""
    location = Output.for_job(spark, source, output).location

    def build_yoy_report(state: str) -> DataFrame:
        report = run_view_sql(spark, location, monthly_view.build_yoy_sql(year))
        growth = growth_pct(year_column(year), year_column(year - 1), 2)
        return report.select(
            F.lit(state).alias("view_state"), "*", growth.alias("yoy_growth_pct")
        )

    monthly_view_store(spark, source, location)
    before = materialize(build_yoy_report("before"))
    monthly_view_update(spark, source, location)
    return before.union(build_yoy_report("after"))


def product_price_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each product's category, list price and cost."""
    history = prices.product_price_history(load_tables(spark, source))
    return Output.for_job(spark, source, output).write("product_price_history", history)


def list_price_check(spark: SparkSession, source: str) -> DataFrame:
    """Compare each incoming line's price with the list price in effect when it was sent."""
    return prices.list_price_check(load_tables(spark, source))
