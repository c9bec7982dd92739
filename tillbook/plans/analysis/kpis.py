"""Headline KPIs and the segment table. `sales` is the output of `cleaned_sales` or a rollup of it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import (
    LAKH,
    MONEY_DECIMAL_TYPE,
    growth_pct,
    safe_divide,
    rounded_percent,
    rounded_ratio,
    total,
)
from tillbook.functions.periods import Period
from tillbook.operators.frames import union_by_name
from tillbook.operators.sales import filter_by_period, sales_with_buyers, with_customer


def sales_kpis(sales: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """Return one row with a calendar year's revenue, order count, year-over-year growth and average order value."""
    matched_sales = with_customer(
        filter_by_period(sales, Period.year(year, with_prior=True)), customers
    )
    is_current_year = Period.year(year).holds("order_date")
    return matched_sales.agg(
        total("net", where=is_current_year).cast(MONEY_DECIMAL_TYPE).alias("revenue"),
        total("net", where=~is_current_year)
        .cast(MONEY_DECIMAL_TYPE)
        .alias("revenue_prior"),
        total("order_count", where=is_current_year).alias("order_count"),
        total("order_count", where=~is_current_year).alias("order_count_prior"),
    ).select(
        "revenue",
        "revenue_prior",
        growth_pct("revenue", "revenue_prior", 1, half_even=True).alias(
            "revenue_yoy_pct"
        ),
        "order_count",
        "order_count_prior",
        growth_pct("order_count", "order_count_prior", 1, half_even=True).alias(
            "orders_yoy_pct"
        ),
        safe_divide("revenue", "order_count").alias("aov"),
    )


def customer_kpis(customers: DataFrame) -> DataFrame:
    """Return one row with all-time total, churned and active customer counts and the churn rate.

    Status is based on `is_active`; a null flag counts as neither churned nor active.
    """
    return customers.agg(
        F.count("*").alias("total_customers"),
        F.count_if(~F.col("is_active")).alias("churned_customers"),
        F.count_if("is_active").alias("active_customers"),
    ).withColumn(
        "churn_rate_pct",
        rounded_percent("churned_customers", "total_customers", 1, half_even=True),
    )


def headline_kpis(sales: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """Combine `sales_kpis` and `customer_kpis` into a single row."""
    combined_kpis = union_by_name(
        [sales_kpis(sales, customers, year), customer_kpis(customers)]
    )
    return combined_kpis.agg(
        *[F.max(name).alias(name) for name in combined_kpis.columns]
    )


def segment_kpis(sales: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """Return revenue, orders, buyers, average order value and revenue share by segment for `year`.

    `chart_position` orders the bars of the segment chart by ascending revenue.
    """
    segments = sales_with_buyers(
        filter_by_period(sales, Period.year(year)), customers, "segment"
    )
    segments = segments.withColumn(
        "revenue", F.coalesce("net", F.lit(0)).cast(MONEY_DECIMAL_TYPE)
    )
    segments = segments.withColumn(
        "all_revenue", F.sum("revenue").over(Window.partitionBy())
    )
    return segments.select(
        "segment",
        "revenue",
        "order_count",
        F.col("buyers").alias("customer_count"),
        rounded_ratio("revenue", "order_count", 2, half_even=True).alias("aov"),
        rounded_percent("revenue", "all_revenue", 2, half_even=True).alias("rev_share"),
        safe_divide("revenue", LAKH).alias("revenue_lakh"),
        F.row_number()
        .over(Window.orderBy("revenue", "segment"))
        .alias("chart_position"),
    ).orderBy("segment")
