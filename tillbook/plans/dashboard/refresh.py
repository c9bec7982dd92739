"""Publish all dashboard datasets as one consistent release."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.parallel import run_concurrently
from tillbook.plans.dashboard import cells, page, panels, payload
from tillbook.plans.dashboard.filters import Slice
from tillbook.sizing import limit_task_size
from tillbook.sources.outputs import Output
from tillbook.sources.releases import current_release, new_release
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

LOOKUP_TABLE = "dashboard_cube"
PAGE = "dashboard_page"


def build_summaries(tables: Tables, fy: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize the sales, customer and category aggregates from which every panel is derived."""
    with limit_task_size(tables.lines):
        (sales, categories), customer_counts = run_concurrently(
            tables.customers.sparkSession,
            lambda: cells.aggregate_sales_and_categories(tables, fy),
            lambda: materialize(cells.aggregate_customers(tables.customers, fy)),
        )
    return sales, customer_counts, categories


def _write_datasets(
    release: Output, sales: DataFrame, customer_counts: DataFrame, categories: DataFrame
) -> dict[str, DataFrame]:
    return release.write_all(
        {
            LOOKUP_TABLE: panels.dashboard_cube(sales, customer_counts),
            "kpi_cards": panels.kpi_cards(sales, customer_counts),
            "fiscal_revenue_trend": panels.fiscal_revenue_trend(sales),
            "segment_share": panels.segment_share(sales),
            "region_revenue": panels.region_revenue(sales),
            "fiscal_churn_trend": panels.fiscal_churn_trend(customer_counts),
            "category_revenue": panels.category_revenue(categories),
            "segment_drilldown": panels.segment_drilldown(sales, customer_counts),
        }
    )


def refresh_dashboard(tables: Tables, output: Output, fy: int) -> DataFrame:
    """Publish the lookup table, cards, five charts and segment table, and return the lookup table.

    Readers keep seeing the previous release until this one is complete.
    """
    with new_release(output) as release:
        return _write_datasets(release, *build_summaries(tables, fy))[LOOKUP_TABLE]


def release_page(tables: Tables, output: Output, fy: int) -> DataFrame:
    """Publish the `refresh_dashboard` datasets together with the frontend JSON, and return the page's labels.

    All outputs share the same aggregates and are published atomically, so the page is consistent with the datasets.
    """
    sales, customer_counts, categories = build_summaries(tables, fy)
    with new_release(output) as release:
        datasets = _write_datasets(release, sales, customer_counts, categories)
        records = {
            PAGE: page.page_records(
                panels.labelled_cards(sales, customer_counts), datasets
            ),
            payload.PAYLOAD: payload.chart_records(sales, customer_counts, categories),
        }
        return page.page_labels(release.write_all(records, "json")[PAGE])


def read_panel(
    spark: SparkSession, location: str, dataset: str, selection: Slice = Slice()
) -> DataFrame:
    """Read a panel's rows for a filter selection from the latest complete release in `location`."""
    return selection.of(
        spark.read.parquet(current_release(Output(spark, location)).path(dataset))
    )
