"""Tests for physical plan properties that matter when tables are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import (
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    find_table_scans,
)
from tests.datasets import product, write_tables
from tillbook.catalog import discover_entry_points
from tillbook.operators.joins import join_dimension
from tillbook.sql_text import load_query_sql

STORED_REPORTS = ["customer_profile", "category_profitability"]


@pytest.fixture(autouse=True)
def large_tables(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.mark.parametrize("name", ["region_performance", "top_products"])
def test_year_filter_is_pushed_down_and_unused_columns_are_pruned(spark, shop, name):
    plan = get_physical_plan(discover_entry_points()[name](spark, shop))
    assert (
        "GreaterThanOrEqual(order_date,2024-01-01)" in plan
        and "LessThanOrEqual(order_date,2024-12-31)" in plan
    )
    assert "email" not in plan and "item_id" not in plan


@pytest.mark.parametrize("name", ["region_performance", "top_products"])
def test_order_id_range_is_pushed_down_to_order_items_scan(spark, shop, name):
    [scan] = find_table_scans(
        "order_items", get_physical_plan(discover_entry_points()[name](spark, shop))
    )
    assert (
        "GreaterThanOrEqual(order_id,3)" in scan
        and "LessThanOrEqual(order_id,9)" in scan
    )


@pytest.mark.parametrize(
    "name",
    ["analysis_run", "sql_report_suite", "dashboard_refresh", "customer_profile"],
)
def test_job_joins_lines_to_orders_only_once(spark, shop, written_plans, name):
    final_plan = get_physical_plan(discover_entry_points()[name](spark, shop))
    assert (
        sum(
            "order_id" in scan
            for scan in find_table_scans("order_items", *written_plans, final_plan)
        )
        == 1
    )


def test_profit_is_partially_aggregated_for_categories_only(
    spark, awkward, written_plans
):
    job = discover_entry_points()["warehouse_reports"]
    assert_matches_sql(job(spark, awkward), load_query_sql(job), awkward)
    [rollup_plan] = [plan for plan in written_plans if "spark_grouping_id" in plan]
    assert "THEN profit#" in rollup_plan and not re.search(
        r"partial_sum\((profit|markup|gross)#", rollup_plan
    )


def test_price_check_spreads_skewed_product_across_partitions(
    spark, tmp_path, many_partitions
):
    sent_at = "2025-02-01 10:00"
    lines = [
        (key, sent_at, key, 1, key % 50 if key % 3 else 7, "1", "90", "")
        for key in range(3000)
    ]
    prices = [(key, sent_at, 7, "Bag", "Garden", str(key), "1") for key in range(1, 4)]
    source = write_tables(
        tmp_path,
        products=map(product, range(50)),
        incoming_items=lines,
        incoming_products=prices,
    )
    job = discover_entry_points()["list_price_check"]
    result_df = job(spark, source)
    assert_matches_sql(result_df, load_query_sql(job), source)
    assert (
        len(
            {
                partition_id
                for product_id, partition_id in collect_rows(
                    result_df.select("product_id", F.spark_partition_id())
                )
                if product_id == 7
            }
        )
        > 1
    )


@pytest.mark.parametrize("name", ["top_products", "category_revenue"])
def test_top_n_limit_is_applied_before_shuffle(spark, shop, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(discover_entry_points()[name](spark, shop)),
    )


@pytest.mark.parametrize("key_type", ["long", "string"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_dimension_splits_skewed_partition_unlike_plain_join(
    spark, configure, how, key_type
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    join_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).cast(key_type)
    )
    skewed_df = spark.range(90_000, numPartitions=8).select(
        join_key.alias("key"), F.xxhash64("id").alias("value")
    )
    means_df = skewed_df.groupBy("key").agg(F.avg("value").alias("mean"))
    baseline_df, optimized_df = (
        joined_df.groupBy("key").agg(F.count_if(F.col("value") > F.col("mean")))
        for joined_df in (
            skewed_df.join(means_df, "key", how),
            join_dimension(skewed_df, means_df, "key", how),
        )
    )
    assert sorted(collect_rows(optimized_df)) == sorted(collect_rows(baseline_df))
    assert "skew=true" in get_physical_plan(
        optimized_df
    ) and "skew=true" not in get_physical_plan(baseline_df)


@pytest.mark.parametrize("name", STORED_REPORTS)
def test_materialized_steps_avoid_forced_broadcasts_cross_joins_and_python_workers(
    spark, shop, written_plans, name
):
    discover_entry_points()[name](spark, shop)
    assert written_plans and not re.search(
        "Broadcast|Cartesian|Python|Arrow", "".join(written_plans)
    )
