"""Detect inconsistencies between a customer's active flag, dates and orders, which distort churn metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.records import any_of
from tillbook.operators.sales import with_customer


def _find_issues(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    issues = F.array_compact(
        F.array([F.when(condition, issue) for issue, condition in checks.items()])
    )
    return df.filter(any_of(checks.values())).select(
        "customer_id", F.explode(issues).alias("issue")
    )


def customer_lifecycle_audit(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per customer and issue. For order date issues, `order_count` is the number of affected orders."""
    is_active = F.col("is_active")
    registration_date = F.col("registration_dt")
    churn_date = F.col("churn_dt")
    order_date = F.col("order_date")
    customer_issues = _find_issues(
        customers,
        {
            "flag_missing": is_active.isNull(),
            "active_but_churned": is_active & churn_date.isNotNull(),
            "inactive_without_date": ~is_active & churn_date.isNull(),
            "churn_before_registration": churn_date < registration_date,
        },
    )
    order_issues = _find_issues(
        with_customer(orders, customers, "registration_dt", "churn_dt"),
        {
            "order_before_registration": order_date < registration_date,
            "order_after_churn": order_date > churn_date,
        },
    )
    order_issue_counts = order_issues.groupBy("customer_id", "issue").agg(
        F.count("*").alias("order_count")
    )
    return order_issue_counts.unionByName(
        customer_issues.withColumn("order_count", F.lit(0))
    )
