"""Data series for the four analysis charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import (
    LAKH,
    MONEY_DECIMAL_TYPE,
    THOUSAND,
    percent,
    safe_divide,
    total,
)
from tillbook.functions.periods import Period
from tillbook.operators.sales import filter_by_period, with_customer


def monthly_trend(sales: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """Return monthly revenue for `year` and the prior year, also in thousands. Months without lines are omitted."""
    return (
        with_customer(
            filter_by_period(sales, Period.year(year, with_prior=True)), customers
        )
        .groupBy(
            F.year("order_date").alias("order_year"),
            F.month("order_date").alias("month_num"),
        )
        .agg(total("net").cast(MONEY_DECIMAL_TYPE).alias("net_revenue"))
        .withColumn("revenue_k", safe_divide("net_revenue", THOUSAND))
        .orderBy("order_year", "month_num")
    )


def segment_revenue_ranking(segment_table: DataFrame) -> DataFrame:
    """Select the segment chart series from the output of `segment_kpis`, sorted by ascending revenue."""
    return segment_table.select(
        "segment", "chart_position", "revenue", "revenue_lakh"
    ).orderBy("chart_position")


def churn_seasonality(customers: DataFrame) -> DataFrame:
    """Return churn by calendar quarter across all years, as a percentage of all customers."""
    quarterly_churn = customers.groupBy(
        F.quarter("churn_dt").alias("churn_quarter")
    ).agg(F.count("*").alias("churned"))
    return (
        quarterly_churn.withColumn(
            "churn_rate_pct",
            percent("churned", F.sum("churned").over(Window.partitionBy())),
        )
        .filter(F.col("churn_quarter").isNotNull())
        .orderBy("churn_quarter")
    )


def top_categories(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` categories by revenue in the given `sales_fact` rows, with revenue also in lakhs."""
    sort_cols = (F.desc("net_revenue"), F.asc("category"))
    category_revenue = fact.groupBy("category").agg(
        total("net_revenue").cast(MONEY_DECIMAL_TYPE).alias("net_revenue")
    )
    top_n_categories = category_revenue.orderBy(*sort_cols).limit(top_n)
    return top_n_categories.select(
        "category",
        F.row_number().over(Window.orderBy(*sort_cols)).alias("chart_position"),
        "net_revenue",
        safe_divide("net_revenue", LAKH).alias("revenue_lakh"),
    )
