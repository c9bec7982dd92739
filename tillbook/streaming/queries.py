"""Entry points for the streaming jobs.

Each job processes the files available in `source` and returns its result. A rerun with the same `output` reads
only new files. Set `every` to a trigger interval, such as `"1 minute"`, to keep the job running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import LINES, ORDERS
from tillbook.operators.cleaning import ORDER_DEDUP_KEYS
from tillbook.sources.outputs import Output
from tillbook.sources.tables import load_tables
from tillbook.streaming import intake, views
from tillbook.streaming.live_table import partition_by_id_range
from tillbook.streaming.runner import StreamRun


def _new_run(
    spark: SparkSession, source: str, output: str | None, every: str | None
) -> StreamRun:
    return StreamRun(source, Output.for_job(spark, source, output), every)


def _run_view(run: StreamRun, view_type: type[views.LiveView]) -> DataFrame:
    view = view_type(load_tables(run.output.spark, run.source), run.output)
    run.start(view.NAME, run.read(view.FED_WITH).writeStream.foreachBatch(view.update))
    run.wait()
    return view.read()


def stream_order_intake(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each incoming order and quarantine invalid records."""
    run = _new_run(spark, source, output, every)
    order_feed = run.read(ORDERS.feed)
    latest_df = intake.latest_orders(order_feed)
    table = intake.start_upsert_stream(
        run,
        "latest_orders",
        latest_df,
        "order_id",
        partition=partition_by_id_range("order_id"),
    )
    run.append_to(
        ORDERS.feed, intake.rejected_orders(order_feed), run.output.quarantine
    )
    run.wait()
    return table.read()


def stream_dedup_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the order stream to one order per customer and day."""
    run = _new_run(spark, source, output, every)
    first_orders = intake.first_orders_per_day(run.read(ORDERS.feed))
    table = intake.start_upsert_stream(
        run,
        "first_orders",
        first_orders,
        *ORDER_DEDUP_KEYS,
        partition="year(order_date)"
    )
    run.wait()
    return table.read()


def stream_hourly_intake(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute hourly ingestion metrics for order lines: volume, duplicates, rejects and net value."""
    run = _new_run(spark, source, output, every)
    table = intake.start_upsert_stream(
        run, "hourly_intake", intake.hourly_intake(run.read(LINES.feed)), "hour_start"
    )
    run.wait()
    return table.read()


def stream_order_line_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich each incoming line with the customer, date and status of its order records sent within an hour of it."""
    run = _new_run(spark, source, output, every)
    matched_df = intake.matched_lines(run.read(LINES.feed), run.read(ORDERS.feed))
    run.append_to("matched_lines", matched_df, run.output)
    run.wait()
    return spark.read.schema(matched_df.schema).parquet(
        run.output.path("matched_lines")
    )


def stream_monthly_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the monthly revenue view from the order line stream."""
    return _run_view(_new_run(spark, source, output, every), views.MonthlyRevenueView)


def stream_sales_kpis(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update revenue, order and order-value KPIs per fiscal year from the order stream."""
    return _run_view(_new_run(spark, source, output, every), views.SalesKpiView)


def stream_churn_kpis(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update churn and active-customer KPIs per segment from the customer stream."""
    return _run_view(_new_run(spark, source, output, every), views.ChurnKpiView)
