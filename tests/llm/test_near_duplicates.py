import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, capture_explain_output, collect_rows
from tests.llm.corpus import (
    query_table,
    components_by_brute_force,
    apply_random_edits,
    create_dataframe,
    prose,
)
from tillbook.llm import near_duplicates, shingles
from tillbook.llm.near_duplicates import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillbook.llm.queries import near_duplicate_groups
from tillbook.sql_text import load_query_sql


def make_edge_case_documents() -> list[tuple]:
    """Build dense, star-shaped, chained and just-below-threshold clusters, plus texts that share a passage."""
    rng = random.Random(0)
    dense, star, chain, borderline, passage = (prose(rng, 100) for _ in range(5))
    texts = (
        [apply_random_edits(rng, dense, 1) for _ in range(60)]
        + [dense] * 20
        + [apply_random_edits(rng, dense, 5) for _ in range(10)]
    )
    texts += [star, *(apply_random_edits(rng, star, 5) for _ in range(40))]
    texts += [chain := apply_random_edits(rng, chain, 4) for _ in range(25)]
    texts += [apply_random_edits(rng, borderline, 3) for _ in range(30)]
    texts += [f"{passage} {prose(rng, 60)}" for _ in range(40)]
    texts += [
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        "ONE",
        " one\t",
        "É é",
        "é é",
        "",
        " \n",
        None,
        None,
    ]
    texts += [
        long_text := prose(rng, 40_000),
        apply_random_edits(rng, long_text, 500),
        long_text[:100_000] + prose(rng, 20_000),
    ]
    return list(zip(rng.sample(range(-100, 900), len(texts)), texts))


@pytest.mark.parametrize(
    "search", [ChosenPathConfig(), ChosenPathConfig(2, block_size=8, max_steps=2)]
)
def test_components_match_brute_force(spark, monkeypatch, search):
    monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 100)
    documents = make_edge_case_documents()
    actual = collect_rows(
        find_near_duplicates(create_dataframe(spark, documents), search)
    )
    assert_same_rows(actual, components_by_brute_force(documents, search.shingle_words))


def test_near_duplicate_groups_match_sql_on_sample_data(spark, generated):
    source = generated("sf0.01")
    expected = query_table(source, "documents", load_query_sql(near_duplicate_groups))
    assert_same_rows(collect_rows(near_duplicate_groups(spark, source)), expected)


def test_large_cluster_needs_about_one_comparison_per_document(spark, monkeypatch):
    rng = random.Random(1)
    original_confirm = near_duplicates._confirm
    candidate_counts = []

    def confirm_spy(candidates_df, *args):
        candidate_counts.extend(
            len(row.set_ids) for row in candidates_df.distinct().collect()
        )
        return original_confirm(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    base_text = prose(rng, 200)
    cluster_df = create_dataframe(
        spark,
        [(doc_id, apply_random_edits(rng, base_text, 1)) for doc_id in range(1500)],
    )
    assert collect_rows(
        find_near_duplicates(cluster_df).groupBy("component_id").count()
    ) == [(0, 1500)]
    assert sum(candidate_counts) <= 2 * 1500


def test_finds_templated_near_duplicates_in_deep_nodes(spark, monkeypatch):
    rng = random.Random(4)
    original_branch = near_duplicates._branch
    steps = []

    def branch_spy(members_df, config, step):
        steps.append(step)
        return original_branch(members_df, config, step)

    monkeypatch.setattr(near_duplicates, "_branch", branch_spy)
    template = prose(rng, 100)
    prefixes = [f"{template} {prose(rng, 6)}" for _ in range(100)]
    documents = list(enumerate(f"{prefix} {prose(rng, 13)}" for prefix in prefixes * 2))
    actual = collect_rows(
        find_near_duplicates(
            create_dataframe(spark, documents),
            ChosenPathConfig(2, block_size=8, max_steps=3),
        )
    )
    assert steps == [1, 2, 3]
    assert_same_rows(actual, components_by_brute_force(documents, 2))


def test_keeps_one_row_per_cluster_regardless_of_id_and_extra_columns(spark):
    rng = random.Random(2)
    first, second, third = (prose(rng, 200) for _ in range(3))
    expected = [
        (0, first, "x"),
        (None, second, None),
        (3, "", "x"),
        (4, "", "x"),
        (5, None, "x"),
        (2, third, "x"),
    ]
    duplicates = [
        (0, first, "x"),
        (2, apply_random_edits(rng, first, 1), "y"),
        (None, first, "y"),
        (None, second, None),
    ]
    documents_df = create_dataframe(
        spark, duplicates + expected, "doc_id long, text string, row string"
    )
    assert_same_rows(collect_rows(drop_near_duplicates(documents_df)), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_dataframe(spark, [])).isEmpty()


def test_bitmap_hamming_distance_is_lower_bound_on_symmetric_difference():
    rng = random.Random(3)
    words = prose(rng, 3000).split()
    texts = [
        " ".join(words[rng.randrange(50) : rng.randrange(60, 3000)]) for _ in range(40)
    ]
    shingle_sets = shingles.build_shingle_sets(pa.array(texts), 2)
    left, right = np.triu_indices(len(shingle_sets), 1)
    estimates = shingles._compute_hamming_distances(
        np.fromiter(map(shingles._build_bitmap, shingle_sets), object), left, right
    )
    exact = np.array(
        [
            len(np.setxor1d(shingle_sets[a], shingle_sets[b]))
            for a, b in zip(left, right)
        ]
    )
    assert (
        (estimates <= exact).all()
        and (estimates % 2 == exact % 2).all()
        and estimates.min() > 0
    )


def test_minhash_match_rate_estimates_jaccard_similarity():
    rng = np.random.default_rng(0)

    def sample_match_rate() -> float:
        union = rng.integers(2**64, size=100, dtype=np.uint64)
        left, right = (
            np.frombuffer(shingles._compute_minhashes(subset), "<u2")
            for subset in (union[10:], union[:90])
        )
        return np.mean(left == right)

    match_rates = [sample_match_rate() for _ in range(400)]
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.01)
    assert np.std(match_rates) == pytest.approx(
        (0.8 * 0.2 / shingles.NUM_MINHASHES) ** 0.5, rel=0.15
    )


def test_higher_recall_requires_more_trees():
    default_config = ChosenPathConfig()
    assert (
        ChosenPathConfig(recall=0.9).trees
        < default_config.trees
        < ChosenPathConfig(recall=0.9999).trees
    )
    assert default_config.chance_to_miss(default_config.trees, steps=1) < 1 / 300_000
    with pytest.raises(ValueError, match="percent"):
        ChosenPathConfig(percent=0)


@pytest.mark.parametrize(
    "search",
    [ChosenPathConfig(), ChosenPathConfig(percent=60), ChosenPathConfig(max_steps=10)],
)
def test_recall_target_is_met_at_every_depth(search):
    num_trees = search.trees
    assert all(
        search.chance_to_miss(num_trees, steps) <= 1 - search.recall
        for steps in range(1, search.max_steps + 1)
    )


def test_only_bitmap_table_is_broadcast_without_runtime_statistics(
    spark, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    rng = random.Random(0)
    text = prose(rng, 200)
    deduplicated_df = drop_near_duplicates(
        create_dataframe(
            spark,
            [(1, text), (2, apply_random_edits(rng, text, 1)), (3, prose(rng, 200))],
        )
    )
    plan_lines = [
        line
        for plan in (*written_plans, capture_explain_output(deduplicated_df))
        for line in plan.splitlines()
    ]
    broadcast_joins = [line for line in plan_lines if "BroadcastHashJoin" in line]
    assert broadcast_joins and all("[word#" in line for line in broadcast_joins)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "10m"
