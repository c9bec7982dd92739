"""Publish all standard reports in one run."""

from collections.abc import Mapping
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.money import EXACT_DECIMAL_TYPE, total
from tillbook.operators.frames import union_by_name
from tillbook.operators.sales import completed_sales
from tillbook.parallel import run_concurrently
from tillbook.plans.reports import buyers, sales
from tillbook.sizing import limit_task_size
from tillbook.sources.outputs import Output
from tillbook.sources.tables import Tables

MONTHLY_VIEW = "monthly_revenue"
_MONTHLY_COLUMNS = """
    month string, fiscal_year int, month_num int, region string, segment string,
    total_orders long, unique_customers long, net_revenue decimal(38,6), avg_order_value double"""

# Temp views are shared by a session's threads. Hold this lock from view registration until the query is resolved.
TEMP_VIEW_LOCK = RLock()


def read_monthly_view(output: Output) -> DataFrame:
    """Read the monthly revenue view that an earlier job wrote to `output`."""
    return output.read(MONTHLY_VIEW, StructType.fromDDL(_MONTHLY_COLUMNS))


def create_temp_views(views: Mapping[str, DataFrame]) -> None:
    with TEMP_VIEW_LOCK:
        for name, df in views.items():
            df.createOrReplaceTempView(name)


def register_views(tables: Tables, monthly_df: DataFrame | None = None) -> None:
    """Register the four tables and `monthly_revenue` as temp views for `spark.sql`.

    The monthly view is recomputed on every query, unless a materialized copy is passed as `monthly_df`.
    """
    if monthly_df is None:
        monthly_df = sales.monthly_revenue(completed_sales(tables), tables.customers)
    create_temp_views(tables.stored() | {MONTHLY_VIEW: monthly_df})


def _write_revenue_reports(
    tables: Tables, output: Output, year: int
) -> dict[str, DataFrame]:
    """Write the five revenue reports from a single scan of the order lines."""
    customer_sales, category_totals = sales.build_booked_summaries(tables, year)
    return output.write_all(
        {
            "monthly_revenue": sales.monthly_revenue(customer_sales, tables.customers),
            "yoy_revenue": sales.yoy_revenue(customer_sales, tables.customers, year),
            "region_performance": sales.region_performance(
                customer_sales, tables.customers, year
            ),
            "segment_performance": sales.segment_performance(
                customer_sales, tables.customers, year
            ),
            "category_profitability": sales.rank_categories(category_totals),
        }
    )


def _write_other_reports(
    tables: Tables, output: Output, year: int
) -> dict[str, DataFrame]:
    return output.write_all(
        {
            "churn_by_quarter": buyers.churn_by_quarter(tables.customers, year),
            "frequency_cohorts": buyers.frequency_cohorts(tables.orders),
        }
    )


def _build_manifest(reports: dict[str, DataFrame], year: int) -> DataFrame:
    control_columns = {
        "monthly_revenue": "total_orders",
        "yoy_revenue": sales.year_column(year),
        "region_performance": "total_orders",
        "segment_performance": "total_orders",
        "churn_by_quarter": "churned_customers",
        "category_profitability": "net_revenue",
        "frequency_cohorts": "customers",
    }
    return union_by_name(
        reports[name].agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            total(column).cast(EXACT_DECIMAL_TYPE).alias("control_total"),
        )
        for name, column in control_columns.items()
    )


def publish_reports(tables: Tables, output: Output, year: int) -> DataFrame:
    """Write the monthly view and the six reports, register the SQL views, and return the manifest.

    The manifest lists each report's row count and a control total, computed from the written files so that
    downstream consumers can verify completeness. It is written last.
    """
    with limit_task_size(tables.lines):
        revenue_reports, other_reports = run_concurrently(
            output.spark,
            lambda: _write_revenue_reports(tables, output, year),
            lambda: _write_other_reports(tables, output, year),
        )
    register_views(tables, revenue_reports["monthly_revenue"])
    return output.write(
        "manifest", _build_manifest(revenue_reports | other_reports, year)
    )
