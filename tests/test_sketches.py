"""Compare sketch estimates with exact results. The largest dataset exceeds the size up to which sketches are exact."""

import math
from itertools import combinations

import pytest

from tests.comparison import run_query, collect_rows, read_parquet_rows
from tests.datasets import write_tables
from tillbook.plans.sketches import queries
from tillbook.sql_text import expand_subqueries


@pytest.fixture(params=["large", "awkward", "empty"])
def source(request, generated) -> str:
    return (
        generated("sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_unique_buyers(spark, source, tmp_path):
    sql = """
        SELECT year(shifted), region_filter, segment_filter, quarter_filter, count(DISTINCT customer_id)
        FROM (SELECT *, order_date + INTERVAL 9 MONTHS AS shifted FROM sales_orders WHERE status = 'completed')
        JOIN $slice_customers USING (customer_id)
        WHERE quarter_filter IN ('all', 'q' || quarter(shifted)) GROUP BY ALL"""
    exact = {row[:4]: row[4] for row in run_query(source, expand_subqueries(sql))}
    estimates = collect_rows(queries.approx_unique_buyers(spark, source, str(tmp_path)))
    assert sorted(row[:4] for row in estimates) == sorted(exact)
    assert all(row[4] == pytest.approx(exact[row[:4]], rel=0.03) for row in estimates)
    assert all(
        len(row[-1]) < 33_000
        for row in read_parquet_rows(tmp_path / "buyer_sketches.parquet")
    )


def test_category_overlap(spark, source):
    sql = "SELECT category, list(customer_id) FROM $product_lines WHERE year(order_date) = 2024 GROUP BY ALL"
    buyers = {
        category: set(ids)
        for category, ids in run_query(source, expand_subqueries(sql))
    }
    estimates = collect_rows(queries.approx_category_overlap(spark, source))
    assert sorted(row[:2] for row in estimates) == list(combinations(sorted(buyers), 2))
    for a, b, approx_union, approx_overlap in estimates:
        union = len(buyers[a] | buyers[b])
        assert 0 <= approx_overlap <= approx_union
        assert (approx_union, approx_overlap) == pytest.approx(
            (union, len(buyers[a] & buyers[b])), abs=0.03 * union
        )


def test_order_value_quantiles(spark, source):
    sql = """
        SELECT year, segment, list(value::DOUBLE ORDER BY value)
        FROM (SELECT year(order_date) AS year, segment, order_id, coalesce(sum(net), 0) AS value
              FROM $customer_lines GROUP BY ALL)
        GROUP BY ALL"""
    groups = {
        (year, segment): values
        for year, segment, values in run_query(source, expand_subqueries(sql))
    }
    estimates = collect_rows(queries.approx_order_value_quantiles(spark, source))
    assert len({row[:3] for row in estimates}) == len(estimates) == 6 * len(groups)
    for year, segment, pct, count, estimate in estimates:
        values = groups[year, segment]
        assert count == len(values)
        min_rank = max(math.floor(count * (pct - 0.5) / 100), 1)
        max_rank = min(math.ceil(count * (pct + 0.5) / 100) + 1, count)
        assert values[min_rank - 1] - 1e-6 <= estimate <= values[max_rank - 1] + 1e-6


def assert_best_sellers_found(spark, source: str) -> None:
    exact = dict(
        run_query(source, "SELECT product_id, count(*) FROM order_items GROUP BY ALL")
    )
    lines = sum(exact.values())
    estimates = collect_rows(queries.approx_best_sellers(spark, source))
    assert {product for product, count in exact.items() if count >= 0.002 * lines} <= {
        row[0] for row in estimates
    }
    for product, estimate, total in estimates:
        assert (
            total == lines
            and exact[product] >= 0.001 * lines
            and abs(estimate - exact[product]) <= 0.001 * lines
        )


def test_best_sellers(spark, source):
    assert_best_sellers_found(spark, source)


def test_best_sellers_when_product_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    lines = [
        (key, 1, -(key % 500) if key % 500 < 50 else key, 1, 1, 0)
        for key in range(100_000)
    ]
    assert_best_sellers_found(spark, write_tables(tmp_path, order_items=lines))
