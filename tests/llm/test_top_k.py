import math
import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import query_table, create_dataframe
from tillbook.llm.queries import nearest_vectors
from tillbook.llm.top_k import quantize, top_k
from tillbook.sql_text import load_query_sql


def search(
    spark, queries: list[tuple], candidates: list[tuple], k: int, **options
) -> list[tuple]:
    queries_df = create_dataframe(
        spark, queries, "query_id long, vector array<long>, low string"
    )
    return collect_rows(
        top_k(
            queries_df,
            create_dataframe(
                spark, candidates, "vec_id long, vector array<long>, score int"
            ),
            k,
            **options
        )
    )


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize(("spread", "bins"), [(1, 1024), (60, 8), (2**29, 1024)])
def test_top_k_matches_brute_force_with_multiple_blocks_ties_and_skew(
    spark, spread, bins
):
    rng = random.Random(spread)
    vectors = [[rng.randint(-spread, spread) for _ in range(4)] for _ in range(200)] + [
        [spread] * 4
    ] * 100
    candidates = list(zip(rng.sample(range(-500, 500), 300), vectors))
    queries = [*candidates[::9], (1000, [0, 0, 0, 0])]
    actual = search(spark, queries, candidates, 5, bins=bins, block_values=100)
    assert_same_rows(actual, brute_force_top_k(queries, candidates, 5))


def test_top_k_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, -1, 9]), (4, [-1, -1, 9])]
    invalid_rows = [(None, [5, 5]), (5, None), (6, [1, None])]
    actual = search(
        spark, [*valid_rows, *invalid_rows, (1, [7, 7])], valid_rows + invalid_rows, 10
    )
    assert_same_rows(actual, brute_force_top_k(valid_rows[:4], valid_rows, 10))


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], []), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_top_k_returns_no_rows_without_eligible_candidates(spark, queries, candidates):
    assert search(spark, queries, candidates, 3) == []


def test_top_k_raises_when_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="64 bits"):
        search(spark, [(1, [2**40])], [(2, [2**40])], 1)


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantized_df = create_dataframe(spark, zip(vectors), "v array<float>").select(
        quantize(F.col("v"))
    )
    assert [vector for (vector,) in collect_rows(quantized_df)] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_nearest_vectors_match_sql_on_sample_data(spark, generated):
    source = generated("sf0.1")
    assert_same_rows(
        collect_rows(nearest_vectors(spark, source)),
        query_table(source, "embeddings", load_query_sql(nearest_vectors)),
    )
