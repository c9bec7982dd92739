import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LABELS_SCHEMA,
    query_table,
    create_dataframe,
    junk,
    make_labelled_corpus,
    prose,
)
from tillbook.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    cut_chunks,
    train,
)
from tillbook.llm.quality_classifier import (
    fit_classifier,
    filter_by_quality,
    quality_score,
)
from tillbook.llm.queries import quality_scores

DOCUMENTS, MARKS = make_labelled_corpus(240)


@pytest.fixture(scope="module")
def network(spark) -> ByteNetwork:
    return fit_classifier(
        create_dataframe(spark, DOCUMENTS),
        create_dataframe(spark, MARKS, LABELS_SCHEMA),
        steps=60,
    )


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 1000])
def test_every_filter_window_is_contained_in_a_chunk(length):
    text = random.Random(0).randbytes(length)
    chunks = [chunk.tobytes() for chunk in cut_chunks(text)]
    assert chunks and all(
        any(text[start : start + FILTER_BYTES] in chunk for chunk in chunks)
        for start in range(length)
    )


@pytest.mark.parametrize("layer", ByteNetwork._fields)
def test_gradient_matches_finite_differences(layer):
    rng = np.random.default_rng(1)
    model = ByteNetwork.untrained(rng)
    model = model._replace(output=rng.normal(size=model.output.shape))
    texts = [cut_chunks(rng.bytes(size)) for size in (0, 90, 700)]
    labels = np.array([1.0, 0.0, 1.0])
    direction = rng.normal(size=getattr(model, layer).shape)

    def compute_loss(step: float) -> float:
        probabilities = model._replace(
            **{layer: getattr(model, layer) + step * direction}
        ).probabilities(texts)
        return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()

    directional_derivative = (
        getattr(model.gradient(texts, labels), layer) * direction
    ).sum()
    assert directional_derivative == pytest.approx(
        (compute_loss(2e-5) - compute_loss(-2e-5)) / 4e-5, rel=0.03, abs=1e-3
    )


def test_learns_spam_phrase_at_any_position():
    rng = random.Random(2)
    labels = np.arange(500) % 2
    texts = [
        f"{prose(rng, rng.randrange(100))} {'' if label else 'WIN $999 NOW'} {prose(rng, rng.randrange(100))}"
        for label in labels
    ]
    chunks = [cut_chunks(text.encode()) for text in texts]
    probabilities = train(chunks[:400], labels[:400], steps=200, seed=0).probabilities(
        chunks[400:]
    )
    assert ((probabilities >= 0.5) == labels[400:]).mean() >= 0.95


def test_filter_drops_unseen_junk_and_keeps_edge_case_prose(spark, network):
    rng = random.Random(3)
    high_quality = [
        (None, prose(rng, 90), 0.0),
        (1, prose(rng, 100_000), None),
        *[(2, prose(rng, 120), 0.1)] * 2,
    ]
    low_quality = [(doc_id, junk(rng, 90), 1.0) for doc_id in range(3, 20)] + [
        (20, prose(rng, 300) + junk(rng, 9000), 1.0)
    ]
    documents_df = create_dataframe(
        spark, high_quality + low_quality, "doc_id long, text string, score double"
    )
    assert_same_rows(
        collect_rows(filter_by_quality(documents_df, network)), high_quality
    )


def test_score_depends_only_on_text_and_treats_null_as_empty(spark, network):
    texts = [None, "", "same words", *[text for _, text in DOCUMENTS], "same words"]
    scored_df = create_dataframe(spark, enumerate(texts)).select(
        "doc_id", quality_score(F.col("text"), network)
    )
    scores = [score for _, score in sorted(collect_rows(scored_df))]
    assert all(0 <= score <= 1 for score in scores)
    assert (scores[0], scores[2]) == pytest.approx((scores[1], scores[-1]), abs=1e-6)


def test_training_ignores_held_out_labels_invalid_labels_and_row_order(spark, network):
    flipped_labels = [
        (doc_id, 1 - label if zlib.crc32(str(doc_id).encode()) % 4 == 2 else label)
        for doc_id, label in MARKS
    ]
    noisy_labels = [
        *flipped_labels,
        *flipped_labels[:9],
        (None, 1),
        (5, None),
        (10**6, 0),
        (1000, 0),
        (1000, 1),
    ]
    documents_df = create_dataframe(
        spark, [*DOCUMENTS[::-1], *DOCUMENTS[:9], (1000, "disputed"), (None, None)]
    )
    assert all(
        map(
            np.array_equal,
            network,
            fit_classifier(
                documents_df,
                create_dataframe(spark, noisy_labels, LABELS_SCHEMA),
                steps=60,
            ),
        )
    )


def test_classifier_fitted_without_labels_keeps_all_rows(spark):
    untrained_model = fit_classifier(
        create_dataframe(spark, []), create_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert filter_by_quality(
        create_dataframe(spark, DOCUMENTS), untrained_model
    ).count() == len(DOCUMENTS)
    assert filter_by_quality(create_dataframe(spark, []), untrained_model).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, generated):
    labels = dict(
        query_table(generated("sf0.01"), "labels", "SELECT doc_id, quality FROM labels")
    )
    scored_rows = collect_rows(quality_scores(spark, generated("sf0.01")))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        and (score >= 0.7) == predicted
        for doc_id, held_out, score, predicted in scored_rows
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in labels
    ]
    assert len(scored_rows) == 1000 and np.mean(is_correct) >= 0.95
