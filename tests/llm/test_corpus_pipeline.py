import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    LABELS_SCHEMA,
    assert_contiguous,
    apply_random_edits,
    make_labelled_corpus,
    prose,
    write_table,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, size string"


@pytest.fixture
def stage_inputs(monkeypatch) -> dict[str, list]:
    """Capture the input rows of each stage during a pipeline run."""
    inputs_by_stage = {}

    def with_input_capture(name, stage):
        def run_stage(spark, docs, source_dir):
            assert docs.columns == ["doc_id", "text", "source", "size"]
            inputs_by_stage[name] = docs.collect()
            return stage(spark, docs, source_dir)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [with_input_capture(*stage) for stage in corpus_pipeline.STAGES],
    )
    return inputs_by_stage


def test_each_stage_processes_previous_stage_output(spark, tmp_path, stage_inputs):
    rng, (documents, labels) = random.Random(0), make_labelled_corpus(300)
    duplicates = [
        (1001, documents[1][1]),
        (1002, apply_random_edits(rng, documents[2][1], 1)),
        documents[3],
    ]
    edge_cases = [
        (2000, None),
        (2001, ""),
        (2002, prose(rng, 20)),
        (None, prose(rng, 150)),
        (2003, prose(rng, 4000)),
    ]
    rows = [
        (doc_id, text, {0: None, 1: "rare"}.get((doc_id or 0) % 10, "hot"))
        for doc_id, text in documents + duplicates + edge_cases
    ]
    write_table(spark, tmp_path, "labels", labels, LABELS_SCHEMA)
    pieces = corpus_pipeline.run(
        spark, write_table(spark, tmp_path, "documents", rows, DOCUMENTS_SCHEMA)
    ).collect()

    input_ids = {
        name: Counter(row.doc_id for row in input_rows)
        for name, input_rows in stage_inputs.items()
    }
    clean_ids = Counter(
        [*(doc_id for doc_id, quality in labels if quality), None, 2003]
    )
    assert (
        input_ids["quality_rules"] - Counter([2000, 2001, 2002])
        == input_ids["near_dedup"]
        == clean_ids + Counter([1001, 1002, 3])
    )
    assert input_ids["source_mixing"] == clean_ids
    assert (
        set(input_ids["packing"]) < set(clean_ids)
        and max(input_ids["packing"].values()) == 3
    )
    assert (
        Counter(row.doc_id for row in pieces if row.piece == 0) == input_ids["packing"]
    )
    assert all(len(row.ids) == 4 * row.length for row in pieces)
    assert_contiguous(
        [(row.sequence_id, row.offset, row.length) for row in pieces], 4096
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path, stage_inputs):
    write_table(spark, tmp_path, "labels", [], LABELS_SCHEMA)
    assert corpus_pipeline.run(
        spark, write_table(spark, tmp_path, "documents", [], DOCUMENTS_SCHEMA)
    ).isEmpty()
    assert list(stage_inputs.values()) == [[]] * 5
