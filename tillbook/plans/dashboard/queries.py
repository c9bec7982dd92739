"""Entry points for the dashboard's datasets. `fy` is the year in which the April-to-March fiscal year ends."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import REPORT_YEAR
from tillbook.plans.dashboard import filters, panels, payload
from tillbook.plans.dashboard.cells import (
    aggregate_categories,
    aggregate_customers,
    aggregate_sales,
)
from tillbook.plans.dashboard.filters import ALL, Slice
from tillbook.plans.dashboard.refresh import (
    refresh_dashboard,
    release_page,
    build_summaries,
)
from tillbook.sources.outputs import Output
from tillbook.sources.tables import load_tables


def slice_sales(
    spark: SparkSession,
    source: str,
    fy: int = REPORT_YEAR,
    region: str = ALL,
    segment: str = ALL,
    quarter: str = ALL,
) -> DataFrame:
    """Return the order lines that match the region, segment and quarter filters."""
    return filters.slice_sales(
        load_tables(spark, source), fy, Slice(region, segment, quarter)
    )


def kpi_cards(spark: SparkSession, source: str, fy: int = REPORT_YEAR) -> DataFrame:
    """Compare revenue, orders, AOV, churn and active customers year over year for every filter combination."""
    tables = load_tables(spark, source)
    return panels.kpi_cards(
        aggregate_sales(tables, fy, with_prior=True),
        aggregate_customers(tables.customers, fy),
    )


def fiscal_revenue_trend(
    spark: SparkSession, source: str, fy: int = REPORT_YEAR
) -> DataFrame:
    """Return current and prior-year revenue by fiscal month for every region and segment filter combination."""
    return panels.fiscal_revenue_trend(
        aggregate_sales(load_tables(spark, source), fy, with_prior=True)
    )


def segment_share(spark: SparkSession, source: str, fy: int = REPORT_YEAR) -> DataFrame:
    """Return each segment's share of revenue for every filter combination."""
    return panels.segment_share(aggregate_sales(load_tables(spark, source), fy))


def region_revenue(
    spark: SparkSession, source: str, fy: int = REPORT_YEAR
) -> DataFrame:
    """Return revenue in lakhs by region for every filter combination."""
    return panels.region_revenue(aggregate_sales(load_tables(spark, source), fy))


def fiscal_churn_trend(
    spark: SparkSession, source: str, fy: int = REPORT_YEAR
) -> DataFrame:
    """Return churn by fiscal quarter for every region and segment filter combination."""
    return panels.fiscal_churn_trend(
        aggregate_customers(load_tables(spark, source).customers, fy)
    )


def category_revenue(
    spark: SparkSession, source: str, fy: int = REPORT_YEAR, top: int = 5
) -> DataFrame:
    """Return the top categories by revenue for every filter combination."""
    return panels.category_revenue(
        aggregate_categories(load_tables(spark, source), fy), top
    )


def segment_drilldown(
    spark: SparkSession, source: str, fy: int = REPORT_YEAR
) -> DataFrame:
    """Return sales, churn and churn band by segment for every filter combination."""
    tables = load_tables(spark, source)
    return panels.segment_drilldown(
        aggregate_sales(tables, fy), aggregate_customers(tables.customers, fy)
    )


def dashboard_cube(
    spark: SparkSession, source: str, fy: int = REPORT_YEAR
) -> DataFrame:
    """Return revenue, orders, AOV, customers, churn and churn band for every filter combination, without publishing."""
    tables = load_tables(spark, source)
    return panels.with_churn_band(
        panels.dashboard_cube(
            aggregate_sales(tables, fy), aggregate_customers(tables.customers, fy)
        )
    )


def format_report(spark: SparkSession, source: str, fy: int = REPORT_YEAR) -> DataFrame:
    """Format revenue, orders, AOV and growth by region and segment as display labels."""
    return panels.format_report(
        aggregate_sales(load_tables(spark, source), fy, with_prior=True)
    )


def dashboard_refresh(
    spark: SparkSession, source: str, output: str | None = None, fy: int = REPORT_YEAR
) -> DataFrame:
    """Publish all dashboard datasets as one release and return the lookup table for every filter combination."""
    return refresh_dashboard(
        load_tables(spark, source), Output.for_job(spark, source, output), fy
    )


def dashboard_payload(
    spark: SparkSession, source: str, output: str | None = None, fy: int = REPORT_YEAR
) -> DataFrame:
    """Write one JSON record of all chart series per region filter value and return the series."""
    records = payload.chart_records(*build_summaries(load_tables(spark, source), fy))
    return payload.publish_payload(records, Output.for_job(spark, source, output))


def dashboard_page_release(
    spark: SparkSession, source: str, output: str | None = None, fy: int = REPORT_YEAR
) -> DataFrame:
    """Publish the datasets and the page JSON as one release and return the card and table labels."""
    return release_page(
        load_tables(spark, source), Output.for_job(spark, source, output), fy
    )
