"""Test blockwise window functions against a single-pass computation over each full group."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tillbook.catalog import discover_entry_points
from tillbook.operators import running
from tillbook.sql_text import load_query_sql

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_window_measures_are_independent_of_block_size(spark, block_size):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), time, rng.choice((None, None, -3, 5)))
        for time in range(120)
    ] + [("c", 0, None)]
    expected = []
    for key in "abc":
        group = [row for row in rows if row[0] == key]
        amounts = [amount for _, _, amount in group if amount is not None]
        for index, row in enumerate(group):
            preceding = [
                (time, amount)
                for _, time, amount in group[:index]
                if amount is not None
            ]
            previous_time = preceding[-1][0] if preceding else None
            next_time = group[index + 1][1] if index + 1 < len(group) else None
            expected.append(
                (
                    *row,
                    sum(amount for _, amount in preceding),
                    sum(amounts) if amounts else None,
                    previous_time,
                    next_time,
                )
            )

    amount, time = F.col("amount"), F.col("time")
    result_df = running.with_window_measures(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, time int, amount int"
        ),
        ["key"],
        F.floor(time / block_size),
        ["time"],
        before=running.sum_before(amount),
        overall=running.group_sum(amount),
        last=running.last_before(F.when(amount.isNotNull(), time)),
        following=running.next_after(time),
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_ids_are_consecutive_when_leading_sort_key_is_skewed(spark):
    skewed_df = spark.range(5000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(3).alias("day"), "id"
    )
    numbered_rows = collect_rows(
        running.assign_ids(skewed_df, "number", ["day", F.desc("id")], first=100)
    )
    sorted_rows = sorted(numbered_rows, key=lambda row: (row[0], -row[1]))
    assert [number for _, _, number in sorted_rows] == list(range(100, 5100))


@pytest.mark.parametrize("name", ["assign_ids", "product_abc_classes", "rfm_scores"])
def test_rankings_match_sql_across_range_partitions(spark, awkward, name):
    query = discover_entry_points()[name]
    assert_matches_sql(query(spark, awkward), load_query_sql(query), awkward)
