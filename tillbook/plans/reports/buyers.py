"""Customer purchase frequency and churn reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.bands import frequency_band
from tillbook.functions.money import rounded_percent, rounded_ratio
from tillbook.functions.periods import Period
from tillbook.operators.sales import completed_orders


def churn_by_quarter(customers: DataFrame, year: int) -> DataFrame:
    """Compute churn for each quarter of `year` as a share of all customers registered by year end.

    The denominator includes customers who churned earlier. Quarters without churn are omitted.
    """
    period = Period.year(year)
    quarter = F.when(period.holds("churn_dt"), F.quarter("churn_dt"))
    # All other customers fall into the null group, so one scan yields both quarterly counts and the denominator.
    quarterly_counts = customers.groupBy(quarter.alias("churn_quarter")).agg(
        F.count("*").alias("churned_customers"),
        F.count_if(Period.until(period.last).holds("registration_dt")).alias(
            "registered"
        ),
    )
    return (
        quarterly_counts.withColumn(
            "total_base", F.sum("registered").over(Window.partitionBy())
        )
        .filter(F.col("churn_quarter").isNotNull())
        .select(
            F.lit(year).alias("churn_year"),
            "churn_quarter",
            "churned_customers",
            "total_base",
            rounded_percent("churned_customers", "total_base", 2).alias(
                "churn_rate_pct"
            ),
        )
        .orderBy("churn_quarter")
    )


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Return the completed order count, first and last order dates, and days between them for each customer id."""
    return (
        completed_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
        .withColumn("active_days", F.datediff("last_order", "first_order"))
    )


def frequency_cohorts(orders: DataFrame) -> DataFrame:
    """Group buyers into cohorts by lifetime completed order count, sorted from least to most frequent."""
    buyer_count = F.count("*")
    cohorts = (
        customer_order_summary(orders)
        .groupBy(frequency_band(F.col("order_count")).alias("customer_type"))
        .agg(
            buyer_count.alias("customers"),
            rounded_ratio(F.sum("order_count"), buyer_count, 1).alias("avg_orders"),
            rounded_ratio(F.sum("active_days"), buyer_count, 0)
            .cast("long")
            .alias("avg_active_days"),
        )
    )
    return (
        cohorts.withColumn("base", F.sum("customers").over(Window.partitionBy()))
        .withColumn("pct_of_base", rounded_percent("customers", "base", 2))
        .drop("base")
        .orderBy("avg_orders")
    )
