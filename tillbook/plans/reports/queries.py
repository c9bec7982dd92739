"""Entry points for the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.periods import Period
from tillbook.model import REPORT_YEAR
from tillbook.operators.sales import completed_sales
from tillbook.plans.reports import buyers, exports, sales, suite
from tillbook.sources.outputs import Output
from tillbook.sources.tables import load_tables


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Register and return a SQL view of orders, buyers, revenue and mean line value by month, region and segment."""
    tables = load_tables(spark, source)
    view = sales.monthly_revenue(completed_sales(tables), tables.customers)
    suite.create_temp_views({suite.MONTHLY_VIEW: view})
    return view


def yoy_revenue(spark: SparkSession, source: str, year: int = REPORT_YEAR) -> DataFrame:
    """Compare each month's revenue with the same month of the previous year."""
    tables = load_tables(spark, source)
    return sales.yoy_revenue(completed_sales(tables), tables.customers, year)


def region_performance(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate orders, buyers, revenue and revenue share by region for `year`."""
    tables = load_tables(spark, source)
    return sales.region_performance(
        completed_sales(tables, Period.year(year)), tables.customers, year
    )


def segment_performance(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate buyers, orders (with or without lines), revenue and revenue share by segment for `year`."""
    tables = load_tables(spark, source)
    booked_sales = completed_sales(tables, Period.year(year), keep_lineless=True)
    return sales.segment_performance(booked_sales, tables.customers, year)


def churn_by_quarter(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute quarterly churn as a share of all customers registered by year end."""
    return buyers.churn_by_quarter(load_tables(spark, source).customers, year)


def category_profitability(
    spark: SparkSession, source: str, year: int = REPORT_YEAR, top: int = 10
) -> DataFrame:
    """Return the top categories by revenue in `year`, with orders, units, gross profit and margin."""
    return sales.category_profitability(load_tables(spark, source), year, top)


def customer_order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's completed order count and the time between their first and last orders."""
    return buyers.customer_order_summary(load_tables(spark, source).orders)


def frequency_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Return the size and average active days of the one-time, occasional, regular and loyal buyer cohorts."""
    return buyers.frequency_cohorts(load_tables(spark, source).orders)


def league_tables(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank regions, segments and top categories by revenue in `year`. Also registers the source tables as SQL views."""
    tables = load_tables(spark, source)
    suite.register_views(tables)
    return sales.league_tables(tables, year)


def run_sql(
    spark: SparkSession, source: str, statement: str, view_in: str | None = None
) -> DataFrame:
    """Run Spark SQL against the four tables and `monthly_revenue`, which is read from `view_in` or recomputed."""
    monthly_view = suite.read_monthly_view(Output(spark, view_in)) if view_in else None
    with suite.TEMP_VIEW_LOCK:
        suite.register_views(load_tables(spark, source), monthly_view)
        return spark.sql(statement)


def run_view_sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run Spark SQL against the `monthly_revenue` view stored in `source`, without loading the base tables."""
    with suite.TEMP_VIEW_LOCK:
        suite.create_temp_views(
            {suite.MONTHLY_VIEW: suite.read_monthly_view(Output(spark, source))}
        )
        return spark.sql(statement)


def yearly_totals(spark: SparkSession, source: str) -> DataFrame:
    """Query the monthly SQL view for total orders and revenue per year."""
    statement = """
        SELECT fiscal_year, sum(total_orders) AS total_orders, sum(net_revenue) AS net_revenue
        FROM monthly_revenue GROUP BY fiscal_year ORDER BY fiscal_year"""
    return run_sql(spark, source, statement)


def sql_report_suite(
    spark: SparkSession, source: str, output: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Write the monthly view and the six standard reports, and return their row counts and control totals."""
    return suite.publish_reports(
        load_tables(spark, source), Output.for_job(spark, source, output), year
    )


def report_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export monthly revenue by category as Parquet, CSV and JSON, and return the rows read back from each."""
    report = exports.monthly_category_revenue(load_tables(spark, source))
    return exports.export_in_all_formats(
        "monthly_category_revenue", report, Output.for_job(spark, source, output)
    )
