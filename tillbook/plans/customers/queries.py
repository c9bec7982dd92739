"""Entry points for the customer reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.periods import Period
from tillbook.model import REPORT_YEAR
from tillbook.plans.customers import loyalty, retention, value
from tillbook.sources.tables import load_tables


def customer_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's order counts by status, revenue, average order value, last purchase and top category."""
    return value.customer_profile(load_tables(spark, source))


def rfm_scores(spark: SparkSession, source: str, year: int = REPORT_YEAR) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend as of the end of `year`."""
    return value.rfm_scores(load_tables(spark, source), Period.year(year).last)


def signup_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return the percentage of each monthly signup cohort that buys in each month from signup onward."""
    tables = load_tables(spark, source)
    return retention.signup_cohort_retention(tables.customers, tables.orders)


def customer_base_movement(spark: SparkSession, source: str) -> DataFrame:
    """Return opening, new, churned and closing customer counts by segment and month."""
    return retention.customer_base_movement(load_tables(spark, source).customers)


def churn_survival(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return customer survival curves by segment as of the end of `year`."""
    return retention.churn_survival(
        load_tables(spark, source).customers, Period.year(year).last
    )


def new_vs_repeat_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly buyers, orders and revenue for new and repeat customers."""
    return loyalty.new_vs_repeat_revenue(load_tables(spark, source))


def frequency_band_migration(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count buyers for each transition between purchase-frequency bands from the prior year to `year`."""
    return loyalty.frequency_band_migration(load_tables(spark, source).orders, year)


def repurchase_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the number of days between a customer's purchases, by segment."""
    tables = load_tables(spark, source)
    return loyalty.repurchase_intervals(tables.customers, tables.orders)


def rolling_active_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Return exact distinct buyer counts over the trailing 1, 30 and 365 days, for every day."""
    return loyalty.rolling_active_buyers(load_tables(spark, source).orders)
