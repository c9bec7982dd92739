"""Order return and cancellation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import line_sum, percent, total
from tillbook.functions.periods import month_label, month_start
from tillbook.model import CANCELLED, RETURNED
from tillbook.operators.sales import with_product
from tillbook.sizing import limit_task_size
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables


def return_rates(tables: Tables) -> DataFrame:
    """Aggregate returned and cancelled orders and their lost revenue by month and category.

    An order is counted in every category in which it has a line. Each order has only one status, so distinct
    order counts can be computed per status and then summed.
    """
    status = F.col("status")
    lines = with_product(
        tables.lines.join(tables.orders, "order_id"), tables.products, "category"
    )
    by_status = lines.groupBy(
        month_start("order_date").alias("month"), "category", "status"
    ).agg(
        F.count_distinct("order_id").alias("orders"),
        line_sum(where=status.isin(RETURNED, CANCELLED)).alias("lost"),
    )
    with limit_task_size(tables.lines):
        by_status = materialize(by_status)
    order_count = F.sum("orders")
    returned_count = total("orders", where=status == RETURNED)
    return by_status.groupBy(month_label("month").alias("month"), "category").agg(
        order_count.alias("order_count"),
        returned_count.alias("returned_orders"),
        total("orders", where=status == CANCELLED).alias("cancelled_orders"),
        percent(returned_count, order_count).alias("return_pct"),
        total("lost").alias("lost_revenue"),
    )
