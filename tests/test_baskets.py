"""Test frequent itemsets and graph metrics against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import run_query, collect_rows
from tillbook.operators.graphs import connected_components, page_rank
from tillbook.operators.itemsets import Baskets, frequent_itemsets
from tillbook.plans.baskets.queries import product_centrality
from tillbook.sql_text import expand_subqueries


def make_baskets(spark, baskets: list[list[int]], limit: int) -> Baskets:
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return Baskets.gather(
        spark.createDataFrame(rows, "basket long, item long"), limit=limit
    )


def count_frequent_itemsets(
    baskets: list[list[int]], sizes, min_baskets: int
) -> dict[tuple, int]:
    counts = Counter(
        itemset
        for items in baskets
        for size in sizes
        for itemset in combinations(sorted(set(items)), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_baskets}


@pytest.fixture(scope="module")
def mixed_baskets() -> list[list[int]]:
    rng = random.Random(3)
    return [
        rng.choices(range(-3, 14), k=rng.choice((1, 2, 3, 4, 4, 7, 12)))
        for _ in range(60)
    ]


@pytest.mark.parametrize("min_baskets", [1, 3, 6])
def test_pair_counts_are_exact_with_oversized_baskets(
    spark, mixed_baskets, min_baskets
):
    baskets = make_baskets(spark, mixed_baskets, limit=4)
    assert {
        (a, b): n for a, b, n in collect_rows(baskets.pair_counts(min_baskets))
    } == count_frequent_itemsets(mixed_baskets, [2], min_baskets)
    assert {
        (item,): n for item, n in collect_rows(baskets.item_counts())
    } == count_frequent_itemsets(mixed_baskets, [1], 1)
    assert baskets.count() == len(mixed_baskets)


def test_full_catalogue_baskets_are_counted_without_pair_explosion(spark):
    catalogue = list(range(20_000))
    cooccurrences_df = make_baskets(
        spark, [catalogue, catalogue, [5, 17]], limit=100
    ).meetings(3)
    assert sorted(collect_rows(cooccurrences_df)) == [
        (0, 5, 17),
        (1, 5, 17),
        (2, 5, 17),
    ]


@pytest.mark.parametrize("limit", [4, 100])
def test_finds_frequent_itemsets_of_every_size(spark, mixed_baskets, limit):
    expected = count_frequent_itemsets(mixed_baskets, range(2, 13), 4)
    assert max(map(len, expected)) >= 4
    actual = collect_rows(
        frequent_itemsets(make_baskets(spark, mixed_baskets, limit), 4)
    )
    assert sorted((tuple(items), count) for items, count in actual) == sorted(
        expected.items()
    )


def test_connected_components_of_long_chain_star_and_clique(spark):
    nodes = random.Random(5).sample(range(-500, 500), 400)
    chain = nodes[:300]
    star = sorted(nodes[300:390])
    clique = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[-1]) for leaf in star[:-1]],
        *combinations(clique, 2),
    ]
    edges_df = spark.createDataFrame(
        [tuple(sorted(edge)) for edge in edges], "a long, b long"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, clique)
        for node in component
    ]
    assert sorted(collect_rows(connected_components(edges_df))) == sorted(expected)


def assert_solves_page_rank(result: list[tuple], edges: list[tuple]) -> None:
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    transition_matrix = weights / weights.sum(axis=0)
    exact_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix, np.full(len(nodes), 0.15)
    ) / len(nodes)
    assert [row[:2] for row in sorted(result)] == list(
        zip(nodes, np.count_nonzero(weights, axis=0))
    )
    np.testing.assert_allclose(
        [score for _, _, score in sorted(result)], exact_scores, rtol=1e-3
    )


def test_page_rank_on_slowly_converging_graphs(spark):
    hub_edges = [(0, leaf, 3 + leaf % 5) for leaf in range(1, 80)]
    chain_edges = [(node, node + 1, 3) for node in range(79, 120)]
    edges = [
        *hub_edges,
        *chain_edges,
        (200, 201, 100_000),
        (201, 202, 3),
        (300, 301, 3),
    ]
    ranks_df = page_rank(
        spark.createDataFrame(edges, "a long, b long, weight long"), edges_per_shard=10
    )
    assert_solves_page_rank(collect_rows(ranks_df), edges)


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
def test_product_centrality(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    edges = run_query(
        source,
        expand_subqueries(
            "SELECT product_a, product_b, shared_baskets FROM $product_pairs"
        ),
    )
    assert_solves_page_rank(collect_rows(product_centrality(spark, source)), edges)
