"""Physical table layout that uses partitioning, bucketing and sorting in place of database indexes.

- By order date: orders are partitioned by month, and lines by the month of their order.
- By order: orders and lines are bucketed identically, so they also join without a shuffle.
- By customer: orders are sorted by customer within each file, so page statistics allow data skipping.
- By region and segment: customers are partitioned by standard region and sorted by segment.

Any job that uses the output directory as its source benefits from this layout, including in later sessions.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tillbook.functions.periods import month_label
from tillbook.model import CUSTOMERS, LINES, ORDERS, PRODUCTS, REGIONS, TABLES
from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import join_dimension
from tillbook.operators.sales import with_order_month
from tillbook.parallel import run_concurrently
from tillbook.plans.quality.profile import null_cells
from tillbook.settings import overridden
from tillbook.sizing import (
    SHUFFLE_PARTITIONS_SETTING,
    INITIAL_PARTITIONS_SETTING,
    ROWS_PER_PARTITION,
    limit_task_size,
)
from tillbook.sources.files import qualify_path
from tillbook.sources.layout import (
    BUCKET_SORT_COLUMNS,
    CATALOG_LOCK,
    DATABASE,
    ORDER_MONTH,
    REGION_GROUP,
    Layout,
    create_database,
)
from tillbook.sources.outputs import Output
from tillbook.sources.tables import Tables

LINES_PER_BUCKET = 1_500_000
MAX_BUCKETS = 65_536

# Partition value for lines with no matching order. It sorts after every month.
NO_MONTH = "none"


def _bucket_count(line_count: int) -> int:
    """Choose a bucket count so each bucket fits in one task, since reports read a bucket across all months at once."""
    return min(max(math.ceil(line_count / LINES_PER_BUCKET), 1), MAX_BUCKETS)


def _bucket_aligned_shuffle_settings(
    row_count: int, buckets: int
) -> dict[str, str | int]:
    """Return Spark settings that limit each partition of an `order_id` shuffle to a bounded subset of one bucket.

    Shuffling and bucketing use the same hash, so any multiple of `buckets` keeps them aligned. Each partition writes
    one file per month, so use the multiple that gives closest to `ROWS_PER_PARTITION` rows to avoid small files.
    """
    num_partitions = buckets * max(round(row_count / buckets / ROWS_PER_PARTITION), 1)
    return {
        INITIAL_PARTITIONS_SETTING: num_partitions,
        SHUFFLE_PARTITIONS_SETTING: num_partitions,
        # Split every oversized partition across write tasks, not just those far larger than the median.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1,
        # An already bucketed source would otherwise be joined with a whole bucket per task.
        "spark.sql.sources.bucketing.enabled": "false",
    }


def _rebalance_for_write(df: DataFrame, buckets: int) -> DataFrame:
    """Colocate rows by bucket and month. Rebalancing splits an oversized bucket across several write tasks."""
    with_bucket = df.withColumn("bucket", F.pmod(F.hash("order_id"), buckets))
    return with_bucket.hint("rebalance", "bucket", ORDER_MONTH).drop("bucket")


def _build_bucketed_writer(name: str, df: DataFrame, buckets: int) -> DataFrameWriter:
    return (
        df.write.partitionBy(ORDER_MONTH)
        .bucketBy(buckets, "order_id")
        .sortBy(BUCKET_SORT_COLUMNS[name])
    )


def _build_writers(tables: Tables, buckets: int) -> dict[str, DataFrameWriter]:
    stored = tables.stored()
    # Nonstandard regions share a partition: directory names cannot hold an empty region and may be case-insensitive.
    region_group = F.when(F.col("region").isin(*REGIONS), F.col("region")).otherwise(
        "other"
    )
    customers = (
        stored[CUSTOMERS.name]
        .withColumn(REGION_GROUP, region_group)
        .hint("rebalance", REGION_GROUP, "segment")
    )
    customers = customers.sortWithinPartitions(REGION_GROUP, "segment", "customer_id")
    orders = with_order_month(stored[ORDERS.name])
    # The join output is already bucket-aligned. A shuffle hash join also means only the writer sorts the lines.
    order_months = orders.select("order_id", ORDER_MONTH).hint("shuffle_hash")
    lines = join_dimension(
        stored[LINES.name], order_months, "order_id", "left", for_buckets=True
    )
    return {
        CUSTOMERS.name: customers.write.partitionBy(REGION_GROUP),
        PRODUCTS.name: stored[PRODUCTS.name].sortWithinPartitions("product_id").write,
        ORDERS.name: _build_bucketed_writer(
            ORDERS.name, _rebalance_for_write(orders, buckets), buckets
        ),
        LINES.name: _build_bucketed_writer(
            LINES.name, lines.fillna({ORDER_MONTH: NO_MONTH}), buckets
        ),
    }


def write_layout(
    tables: Tables, output: Output, database: str = DATABASE, buckets: int | None = None
) -> Tables:
    """Write the four tables to `output`, register them in the catalog as `<database>.<table>`, and return them."""
    line_count = tables.lines.count()
    spark = output.spark
    layout = Layout(buckets or _bucket_count(line_count))
    shuffle_settings = _bucket_aligned_shuffle_settings(
        line_count + tables.orders.count(), layout.buckets
    )

    def save_table(name: str, writer: DataFrameWriter) -> None:
        writer.saveAsTable(
            layout.catalog_name(name),
            "parquet",
            "overwrite",
            path=qualify_path(spark, output.path(name)),
        )

    Layout.withdraw(spark, output.location)
    create_database(spark, DATABASE, output.location)
    with limit_task_size(tables.lines), overridden(spark, shuffle_settings):
        run_concurrently(
            spark,
            *[
                partial(save_table, *item)
                for item in _build_writers(tables, layout.buckets).items()
            ],
        )
    layout.publish(spark, output.location)

    create_database(spark, database, output.location)
    for table in TABLES:
        view_query = (
            f"SELECT {', '.join(table.columns)} FROM {layout.catalog_name(table.name)}"
        )
        with CATALOG_LOCK:
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{table.name} AS {view_query}")
    return Tables(lambda name: spark.table(layout.catalog_name(name)))


def layout_inventory(warehouse: Tables) -> DataFrame:
    """Return row counts, id ranges and null counts by order month, customer region or table, for reconciliation."""
    slice_columns = {ORDERS: month_label("order_date"), CUSTOMERS: F.col("region")}
    return union_by_name(
        warehouse[table.name]
        .groupBy(
            F.lit(table.name).alias("table_name"),
            slice_columns.get(table, F.lit("all")).alias("slice_value"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min(table.key).alias("min_id"),
            F.max(table.key).alias("max_id"),
            null_cells(table.columns).alias("null_cells"),
        )
        for table in TABLES
    )
