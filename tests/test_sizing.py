"""Jobs on order lines must scale their task count with the line count, even with few session shuffle partitions."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, collect_rows
from tests.datasets import customer, product, make_single_line_orders, write_tables
from tillbook import adopt_tables, load_tables, sizing
from tillbook.catalog import discover_entry_points
from tillbook.operators.joins import join_dimension
from tillbook.operators.sales import completed_lines, with_order
from tillbook.plans.dashboard import cells
from tillbook.plans.loading import warehouse
from tillbook.sources.outputs import Output
from tillbook.sql_text import load_query_sql


@pytest.fixture(autouse=True)
def two_partitions(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )


def largest_partition(rows) -> int:
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_limit_task_size_keeps_stricter_settings_and_restores_config(spark, configure):
    scan_key, shuffle_key, _ = sizing.MAX_BYTES
    configure({scan_key: "1GB", shuffle_key: "16k"})
    original_conf = spark.conf.getAll
    with sizing.limit_task_size(spark.range(5 * sizing.ROWS_PER_PARTITION)):
        applied = [
            int(spark.conf.get(key))
            for key in (scan_key, shuffle_key, sizing.INITIAL_PARTITIONS_SETTING)
        ]
    assert applied == [sizing.MAX_BYTES[scan_key], 16 * 1024, 5]
    assert spark.conf.getAll == original_conf


def test_bucketed_join_partitions_do_not_exceed_bucket_size(
    spark, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse, "LINES_PER_BUCKET", 2500)
    bucketed_tables = warehouse.write_layout(
        load_tables(spark, sample), Output(spark, str(tmp_path)), database="sized"
    )
    lines = completed_lines(bucketed_tables)
    assert largest_partition(lines) <= 2500 < lines.count()


def count_rows_per_file(warehouse_dir) -> list[int]:
    return [
        pq.read_metadata(file).num_rows
        for file in warehouse_dir.glob("order_items.parquet/*/part-*")
    ]


@pytest.mark.parametrize(("line_count", "writers"), [(4000, 15), (1000, 9)])
def test_writers_per_bucket_depend_on_row_counts_not_shuffle_partitions(
    spark, tmp_path, configure, many_partitions, monkeypatch, line_count, writers
):
    configure({"spark.sql.shuffle.partitions": "25"})
    monkeypatch.setattr(warehouse, "ROWS_PER_PARTITION", 500)
    sales = make_single_line_orders([(1, "2024-06-01", 1, 10)] * 4000)
    source = write_tables(
        tmp_path / "in", **sales | {"order_items": sales["order_items"][:line_count]}
    )
    for target in (tmp_path / "first", tmp_path / "copy"):
        warehouse.write_layout(
            load_tables(spark, source),
            Output(spark, str(target)),
            database="sized",
            buckets=3,
        )
        assert (
            len(count_rows_per_file(target)) == writers
            and sum(count_rows_per_file(target)) == line_count
        )
        source = str(target)


def test_skewed_order_is_split_across_writers(spark, tmp_path, configure):
    _, shuffle_key, skew_key = sizing.MAX_BYTES
    configure({shuffle_key: "1k", skew_key: "1k"})
    ids = spark.range(10_000, numPartitions=8)
    order = "if(id % 5 = 0, 0, id) AS order_id"
    tables = load_tables(spark, write_tables(tmp_path / "in")).stored() | {
        "sales_orders": ids.selectExpr(
            "id AS order_id", "1 AS customer_id", "'2024-06-01' AS order_date"
        ),
        "order_items": ids.selectExpr(
            "id AS item_id",
            order,
            "id AS product_id",
            "1 AS quantity",
            "id AS unit_price",
        ),
    }
    warehouse.write_layout(
        adopt_tables(**tables),
        Output(spark, str(tmp_path / "out")),
        database="sized",
        buckets=10,
    )
    assert (
        max(count_rows_per_file(tmp_path / "out")) < 2000
        and sum(count_rows_per_file(tmp_path / "out")) == 10_000
    )


@pytest.mark.parametrize(
    "switch",
    ["spark.sql.adaptive.enabled", "spark.sql.adaptive.coalescePartitions.enabled"],
)
@pytest.mark.parametrize("name", ["dashboard_payload", "dashboard_refresh"])
def test_shuffle_partitions_scale_with_line_count_without_aqe_coalescing(
    spark, shop, configure, monkeypatch, written_plans, name, switch
):
    configure({switch: "false"})
    monkeypatch.setattr(sizing, "ROWS_PER_PARTITION", 1)
    original_conf = spark.conf.getAll
    job = discover_entry_points()[name]
    assert_matches_sql(job(spark, shop), load_query_sql(job), shop)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(order_id#\w+, (\d+)\)", "".join(written_plans)
    )
    assert set(map(int, partition_counts)) == {load_tables(spark, shop).lines.count()}
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("order_count", [2000, 8000])
def test_refresh_bounds_partition_size_with_skewed_customer_and_product(
    spark, tmp_path, many_partitions, monkeypatch, order_count
):
    monkeypatch.setattr(sizing, "ROWS_PER_PARTITION", 200)
    keys = [key if key % 3 else 0 for key in range(order_count)]
    sales = make_single_line_orders((key, "2023-06-01", key, 10) for key in keys)
    source = write_tables(
        tmp_path,
        customers=map(customer, set(keys)),
        products=map(product, set(keys)),
        **sales,
    )
    max_partition_sizes = []

    def with_order_spy(lines, orders):
        max_partition_sizes.extend(map(largest_partition, (lines, orders)))
        return with_order(lines, orders)

    monkeypatch.setattr(cells, "with_order", with_order_spy)
    job = discover_entry_points()["dashboard_refresh"]
    assert_matches_sql(job(spark, source), load_query_sql(job), source)
    assert max(max_partition_sizes) <= 2 * sizing.ROWS_PER_PARTITION


@pytest.mark.parametrize("key_type", ["long", "string"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_with_null_unmatched_and_duplicate_keys(
    spark, monkeypatch, how, key_type
):
    monkeypatch.setattr(sizing, "ROWS_PER_PARTITION", 5 * sizing.SPLITS_PER_PARTITION)
    keys = [1] * 30 + [2] * 11 + [3] * 6 + [4] * 5 + [None] * 20 + [1 << 40]
    fact_rows = [(key, index if index % 7 else None) for index, key in enumerate(keys)]
    dim_rows = [(1, "a"), (2, "b"), (2, "c"), (4, "d"), (None, "e"), (1 << 40, "f")]
    fact_df, dim_df = (
        spark.createDataFrame(values, f"key long, {column_ddl}").withColumn(
            "key", F.col("key").cast(key_type)
        )
        for values, column_ddl in ((fact_rows, "id long"), (dim_rows, "name string"))
    )
    assert [
        (int(key), count)
        for key, count in sizing.get_hot_key_salt_counts(fact_df, "key").items()
    ] == [(1, 6), (2, 3), (3, 2)]
    salted_df = join_dimension(fact_df, dim_df, "key", how, spread_by="id")
    plain_df = fact_df.join(dim_df, "key", how)
    assert salted_df.columns == plain_df.columns
    assert Counter(collect_rows(salted_df)) == Counter(collect_rows(plain_df))
