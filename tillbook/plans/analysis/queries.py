"""Entry points for the cleaned fact table, the KPIs and the chart series."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.periods import FISCAL_START_MONTH, Period
from tillbook.model import REPORT_YEAR
from tillbook.plans.analysis import charts, kpis
from tillbook.plans.analysis.run import run_analysis
from tillbook.sizing import limit_task_size
from tillbook.sources.outputs import Output
from tillbook.sources.tables import load_tables


def kpi_churn_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the percentage of all customers who are flagged inactive."""
    counts = kpis.customer_kpis(load_tables(spark, source).customers)
    return counts.select("churned_customers", "total_customers", "churn_rate_pct")


def kpi_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Count customers who are flagged active, whether or not they have ordered."""
    return kpis.customer_kpis(load_tables(spark, source).customers).select(
        "active_customers"
    )


def churn_seasonality(spark: SparkSession, source: str) -> DataFrame:
    """Return churn by calendar quarter across all years."""
    return charts.churn_seasonality(load_tables(spark, source).customers)


def analysis_run(
    spark: SparkSession, source: str, output: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Write a year's data quality checks, KPIs, segment table and chart series, and return the headline KPIs."""
    return run_analysis(
        load_tables(spark, source), Output.for_job(spark, source, output), year
    )
