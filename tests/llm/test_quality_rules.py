import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LABELS_SCHEMA,
    query_table,
    create_dataframe,
    make_labelled_corpus,
    prose,
    extract_words,
)
from tillbook.llm import text_statistics
from tillbook.llm.isolation_forest import IsolationForest
from tillbook.llm.quality_rules import (
    UNCALIBRATED_THRESHOLD,
    calibrate_threshold,
    fit_rules,
    measure,
)
from tillbook.llm.queries import rule_verdicts

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def counted_by_hand(text: str | None) -> tuple:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text("aAé🛒#<. \n\r\t\x0b\x0c\x1c\x85\xa0", max_size=40),
        min_size=1,
        max_size=5,
    )
)
def test_statistics_match_reference_implementation(texts):
    statistics = text_statistics.count_statistics(
        pa.array(["sliced off", *texts])[1:]
    ).to_pylist()
    assert [tuple(row[name] for name in BASE_STATISTICS) for row in statistics] == list(
        map(counted_by_hand, texts)
    )


def test_trigrams_do_not_collide_when_three_word_codes_exceed_64_bits():
    assert (
        text_statistics._count_repeated_words(np.array([0, 1, 2, 2**20, 1, 2]), 2**22)
        == 0
    )


def test_isolation_forest_detects_outliers_and_handles_zero_variance():
    points = np.random.default_rng(0).normal(size=(500, 3))
    forest = IsolationForest.fit(points, 100, 64, seed=0)
    inlier_score, outlier_score = forest.anomaly_scores(
        np.array([[0, 0, 0], [6, -6, 6]])
    )
    assert inlier_score < 0.45 and outlier_score > 0.7
    for constant_points in (np.ones((9, 3)), np.ones((1, 3)), np.ones((0, 3))):
        assert IsolationForest.fit(constant_points, 5, 64, seed=0).anomaly_scores(
            points
        ) == pytest.approx(0.5)


@pytest.mark.parametrize(
    ("histogram", "threshold"),
    [
        ([], UNCALIBRATED_THRESHOLD),
        ([(400, True, 90), (550, False, 10)], 0.549),
        ([(400, True, 90), (800, True, 1)], 0.8),
        ([(700, True, 50), (750, False, 10), (900, True, 1)], 0.7),
    ],
)
def test_threshold_is_calibrated_from_labels(histogram, threshold):
    assert calibrate_threshold(histogram) == threshold


@pytest.fixture(scope="module")
def rules(spark):
    documents, labels = make_labelled_corpus(600)
    return fit_rules(
        measure(create_dataframe(spark, documents)),
        create_dataframe(spark, [*labels[:400], (None, 0), (1, None)], LABELS_SCHEMA),
    )


def test_rules_drop_unseen_junk_and_keep_prose(spark, rules):
    documents, labels = make_labelled_corpus(300, seed=1)
    retained_ids = {
        doc_id
        for doc_id, _ in collect_rows(rules.keep(create_dataframe(spark, documents)))
    }
    assert len(retained_ids ^ {doc_id for doc_id, label in labels if label}) <= 3


def test_rules_handle_edge_case_rows(spark, rules):
    rng = random.Random(4)
    high_quality = [
        (None, prose(rng, 150), False),
        (1, prose(rng, 50_000), None),
        *[(2, prose(rng, 150), False)] * 2,
    ]
    low_quality = [
        (3, None, True),
        (4, "", True),
        (5, prose(rng, 49), True),
        (6, f"{prose(rng, 60)} " * 2, True),
    ]
    assert_same_rows(
        collect_rows(
            rules.keep(
                create_dataframe(
                    spark,
                    high_quality + low_quality,
                    "doc_id long, text string, kept boolean",
                )
            )
        ),
        high_quality,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        fit_rules(
            measure(create_dataframe(spark, [])),
            create_dataframe(spark, [], LABELS_SCHEMA),
        )
        .keep(create_dataframe(spark, []))
        .isEmpty()
    )


def test_rule_verdicts_on_sample_data(spark, generated):
    source = generated("sf0.01")
    texts = dict(query_table(source, "documents", "SELECT doc_id, text FROM documents"))
    labels = dict(query_table(source, "labels", "SELECT doc_id, quality FROM labels"))
    results = rule_verdicts(spark, source).collect()
    assert {row.doc_id: row[1:6] for row in results} == {
        doc_id: counted_by_hand(text) for doc_id, text in texts.items()
    }
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in results
    )
    assert not any(row.kept and row.base_failed for row in results)
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]
                for row in results
                if row.doc_id in labels and not row.base_failed
            ]
        )
        >= 0.99
    )
