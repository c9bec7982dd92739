"""Customer growth, retention and churn. Churn is based on `churn_dt`; the active flag is ignored."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import percent, safe_divide
from tillbook.functions.periods import (
    Period,
    date_literal,
    month_label,
    month_start,
    month_diff,
)
from tillbook.operators.frames import union_by_name
from tillbook.operators.sales import completed_orders
from tillbook.operators.timeline import fill_gaps


def signup_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the percentage of each monthly signup cohort with a completed order in each month from signup onward."""
    customer_cohorts = customers.select(
        "customer_id", month_start("registration_dt").alias("cohort")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort").agg(
        F.count("*").alias("cohort_size")
    )
    active_months = (
        completed_orders(orders)
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    buyers = (
        active_months.join(customer_cohorts, "customer_id")
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", month_diff("cohort", "month").alias("months_since"))
        .agg(F.count("*").alias("buyers"))
    )
    return buyers.join(cohort_sizes, "cohort").select(
        month_label("cohort").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "buyers",
        percent("buyers", "cohort_size").alias("retention_pct"),
    )


def customer_base_movement(customers: DataFrame) -> DataFrame:
    """Return opening, new, churned and closing customer counts for each segment in every month.

    A churn date before registration is clamped to the registration date, so churn never precedes signup.
    """
    churned_customers = customers.dropna(subset="churn_dt").withColumn(
        "left", F.greatest("registration_dt", "churn_dt")
    )
    signup_groups = customers.groupBy(
        "segment", month_start("registration_dt").alias("start")
    )
    churn_groups = churned_customers.groupBy(
        "segment", month_start("left").alias("start")
    )
    monthly_counts = union_by_name(
        [
            signup_groups.agg(F.count("*").alias("joined")),
            churn_groups.agg(F.count("*").alias("churned")),
        ]
    )
    net_change = F.col("joined") - F.col("churned")
    return (
        fill_gaps(monthly_counts, "segment", "start", "MONTH")
        .withColumn(
            "closing",
            F.sum(net_change).over(Window.partitionBy("segment").orderBy("start")),
        )
        .select(
            "segment",
            month_label("start").alias("month"),
            (F.col("closing") - net_change).alias("opening"),
            "joined",
            "churned",
            "closing",
            percent("churned", F.col("closing") + F.col("churned")).alias("churn_pct"),
        )
    )


def churn_survival(customers: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier curves by segment: the probability of remaining a customer after a given number of days.

    Customers who had not churned by `as_of` are right-censored and count as at risk while observed. The windows
    run over one row per segment and tenure, regardless of the number of customers.
    """
    observation_period = Period.until(as_of)
    tenure = F.greatest(
        F.datediff(F.least("churn_dt", date_literal(as_of)), "registration_dt"),
        F.lit(0),
    )
    tenure_counts = (
        customers.filter(observation_period.holds("registration_dt"))
        .groupBy("segment", tenure.alias("tenure_days"))
        .agg(
            F.count("*").alias("ending"),
            F.count_if(observation_period.holds("churn_dt")).alias("churned"),
        )
    )
    segment_window = Window.partitionBy("segment")
    conditional_survival = safe_divide(F.col("at_risk") - F.col("churned"), "at_risk")
    return (
        tenure_counts.withColumn(
            "at_risk",
            F.sum("ending").over(segment_window.orderBy(F.desc("tenure_days"))),
        )
        .filter(F.col("churned") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(segment_window.orderBy("tenure_days")),
        )
        .select("segment", "tenure_days", "at_risk", "churned", "survival")
    )
