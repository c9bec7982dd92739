"""A materialized monthly revenue view, refreshed incrementally by month as orders are corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.periods import month_label
from tillbook.model import COMPLETED, ORDERS
from tillbook.operators.frames import union_by_name
from tillbook.operators.records import parse_row_versions
from tillbook.operators.sales import completed_orders, completed_sales, order_sales
from tillbook.parallel import run_concurrently
from tillbook.plans.loading.upserts import apply_changes, changed_rows
from tillbook.plans.reports.sales import monthly_revenue, year_column
from tillbook.plans.reports.suite import MONTHLY_VIEW, read_monthly_view
from tillbook.sources.files import exists
from tillbook.sources.outputs import Output
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

VIEW_KEY = ["month", "region", "segment"]


def get_order_corrections(tables: Tables) -> DataFrame:
    """Return updates to existing orders from their latest valid feed record. Unknown order ids are ignored."""
    versions = parse_row_versions(tables[ORDERS.feed], ORDERS)
    return materialize(
        changed_rows(tables.orders, versions, ORDERS).filter(
            F.col("replaces").isNotNull()
        )
    )


def _repartition_by_month(view: DataFrame) -> DataFrame:
    return view.repartition(view.sparkSession.sparkContext.defaultParallelism, "month")


def write_view(view: DataFrame, output: Output) -> DataFrame:
    """Write the `monthly_revenue` rows partitioned by month."""
    return output.write(
        MONTHLY_VIEW, _repartition_by_month(view), partition_by=["month"]
    )


def _get_affected_months(corrections: DataFrame) -> set[str]:
    """Return the months of completed orders before or after correction. Distinct months are few enough to collect."""
    versions = (F.col("replaces"), F.struct("order_date", "status"))
    completed_months = [
        F.when(order.status == COMPLETED, month_label(order.order_date))
        for order in versions
    ]
    return {
        month
        for (month,) in corrections.select(F.explode(F.array(completed_months)))
        .dropna()
        .distinct()
        .collect()
    }


def refresh_view(tables: Tables, corrections: DataFrame, output: Output) -> DataFrame:
    """Recompute and overwrite only the month partitions affected by corrections, and return the full view.

    Distinct customer counts are not additive, so affected months are fully recomputed, reading only their lines.
    Overwriting a partition is idempotent, so an interrupted refresh is safe to rerun.
    """
    if not exists(output.spark, output.path(MONTHLY_VIEW)):
        raise FileNotFoundError(
            f"there is no monthly view to refresh in {output.location}"
        )
    months = output.note_refreshed(MONTHLY_VIEW, _get_affected_months(corrections))
    in_months = month_label("order_date").isin(months)
    existing_orders = tables.orders.filter(in_months)
    corrected_orders = corrections.filter(in_months)
    lines = tables.lines_of(
        union_by_name(
            [
                existing_orders,
                corrected_orders.select("order_id", "replaces.order_date"),
            ]
        )
    )
    orders = apply_changes(existing_orders, corrections, ORDERS).filter(in_months)
    recomputed = materialize(
        monthly_revenue(order_sales(completed_orders(orders), lines), tables.customers)
    )
    output.replace_partitions(
        MONTHLY_VIEW, _repartition_by_month(recomputed), "month", months
    )
    return read_monthly_view(output)


def restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the view with a full outer join on the view key."""
    old = before.select(
        *VIEW_KEY,
        F.col("total_orders").alias("orders_before"),
        F.col("net_revenue").alias("revenue_before"),
    )
    new = after.select(*VIEW_KEY, "total_orders", "unique_customers", "net_revenue")
    return new.join(old, VIEW_KEY, "full").fillna(
        0, ["total_orders", "unique_customers", "orders_before"]
    )


def restate_monthly_revenue(tables: Tables, output: Output) -> DataFrame:
    """Write the baseline view, apply the incoming corrections, then write and return the restatement."""

    def write_baseline_view() -> DataFrame:
        view = materialize(monthly_revenue(completed_sales(tables), tables.customers))
        write_view(view, output)
        return view

    before, corrections = run_concurrently(
        output.spark, write_baseline_view, lambda: get_order_corrections(tables)
    )
    return output.write(
        "restatement", restatement(before, refresh_view(tables, corrections, output))
    )


def build_yoy_sql(year: int) -> str:
    """Build a SQL query over the view that returns monthly revenue for `year` and the prior year."""
    sum_exprs = (
        f"sum(if(fiscal_year = {fy:d}, net_revenue, 0)) AS {year_column(fy)}"
        for fy in (year, year - 1)
    )
    return f"SELECT month_num, {', '.join(sum_exprs)} FROM {MONTHLY_VIEW} GROUP BY month_num"
