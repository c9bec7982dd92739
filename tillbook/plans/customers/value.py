"""Customer value metrics: purchase profiles and RFM scores."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import (
    EXACT_DECIMAL_TYPE,
    safe_divide,
    subtotal_sum,
    total,
    zero_if_null,
)
from tillbook.functions.periods import Period, date_literal
from tillbook.model import COMPLETED, STATUSES
from tillbook.operators.joins import join_dimension
from tillbook.operators.running import (
    group_sum,
    sum_before,
    with_global_window_measures,
)
from tillbook.operators.sales import category_sales, completed_sales
from tillbook.sizing import limit_task_size
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

RFM_LEVELS = 5


def _summarize_purchases(tables: Tables) -> DataFrame:
    """Compute each buyer's order counts by status, spend and top category from a single join of lines and orders."""
    lines = join_dimension(
        tables.lines,
        tables.products.select("product_id", "category"),
        "product_id",
        "left",
    )
    order_lines = tables.orders.join(lines.hint("merge"), "order_id", "left")
    sales = category_sales(order_lines, ["customer_id", "order_date", "status"])
    is_completed = F.col("status") == COMPLETED
    is_sale = is_completed & F.col("has_lines")
    count_conditions = {
        f"{status}_orders": F.col("status") == status for status in STATUSES
    } | {"orders_with_lines": is_sale}
    category_totals = sales.groupBy(
        "customer_id", F.when(is_sale, F.col("category")).alias("category")
    ).agg(
        *[
            total("order_count", where=condition).alias(name)
            for name, condition in count_conditions.items()
        ],
        F.max(F.when(is_completed, F.col("order_date"))).alias("last_order"),
        zero_if_null(subtotal_sum("net", where=is_sale)).alias("net"),
    )
    category_sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("net"), "category")
    )
    return category_totals.groupBy("customer_id").agg(
        *[F.sum(name).alias(name) for name in (*count_conditions, "net")],
        F.max("last_order").alias("last_order"),
        F.min_by("category", category_sort_key).alias("top_category"),
    )


def customer_profile(tables: Tables) -> DataFrame:
    """Return order counts by status, revenue, average order value and top category by spend for each customer.

    Customers without orders are included.
    """
    profiles = tables.customers.join(
        _summarize_purchases(tables), "customer_id", "left"
    ).select(
        "customer_id",
        "region",
        "segment",
        *[
            zero_if_null(f"{status}_orders").alias(f"{status}_orders")
            for status in STATUSES
        ],
        "last_order",
        zero_if_null("net").cast(EXACT_DECIMAL_TYPE).alias("net_revenue"),
        safe_divide("net", "orders_with_lines").alias("aov"),
        "top_category",
    )
    with limit_task_size(tables.lines):
        return materialize(profiles)


def recency_frequency_spend(tables: Tables, as_of: date) -> DataFrame:
    """Return days since the last order, order count and total spend for each customer with a purchase by `as_of`."""
    return (
        completed_sales(tables, Period.until(as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(date_literal(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            total("net").cast(EXACT_DECIMAL_TYPE).alias("monetary"),
        )
    )


def _compute_score_thresholds(buyers: DataFrame, metrics: list[Column]) -> DataFrame:
    """Return the minimum value (`merit`) per `measure` and `score`, using exact quantiles from one distributed sort.

    The histograms are sorted by measure first, so the running count for measure n starts at n times the buyer count.
    """
    metric_values = buyers.select(
        F.posexplode(F.array(metrics)).alias("measure", "merit")
    )
    histogram = metric_values.groupBy("measure", "merit").count()
    count = F.col("count")
    ranked = with_global_window_measures(
        histogram,
        ["measure", "merit"],
        before=sum_before(count),
        entries=group_sum(count),
    )
    score = F.expr(
        f"1 + {RFM_LEVELS} * (before * {len(metrics)} - measure * entries) div entries"
    )
    return ranked.groupBy("measure", score.alias("score")).agg(
        F.min("merit").alias("merit")
    )


def rfm_scores(tables: Tables, as_of: date) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and spend, by the share of buyers who rank strictly lower.

    Equal values get equal scores, so the five groups can be uneven.
    """
    buyers = materialize(recency_frequency_spend(tables, as_of))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    thresholds = sorted(
        _compute_score_thresholds(buyers, list(metrics.values())).collect()
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for metric_index, score, threshold in thresholds:
        name = list(metrics)[metric_index]
        scores[name] = F.when(metrics[name] >= threshold, score).otherwise(scores[name])
    return buyers.withColumns(scores)
