import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    query_table,
    assert_contiguous,
    create_dataframe,
    extract_words,
)
from tillbook.llm import mixing
from tillbook.llm.mixing import (
    find_golden_ratio_step,
    mix_sources,
    build_source_schedule,
    weights_by_name,
    round_robin_weights,
)
from tillbook.llm.queries import source_mix

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, taken string"


def compute_expected_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= {source: 3.0 * source_sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def assert_matches_targets(usage: list, documents: list[tuple]) -> None:
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, source in documents:
        source_sizes[source] += len(extract_words(text))
    targets = compute_expected_targets(source_sizes)
    expected = [
        (
            doc_id,
            source,
            len(extract_words(text)),
            source_sizes[source],
            targets[source],
        )
        for doc_id, text, source in documents
    ]
    assert_same_rows(
        [
            (row.doc_id, row.source, row.size, row.source_size, row.target)
            for row in usage
        ],
        expected,
    )
    for row in usage:
        epochs = row.target / (row.source_size or 1)
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= math.ceil(epochs) * row.size
            <= 3 * row.size
        )
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_capped_skewed_null_and_empty_sources_match_targets(spark, many_partitions):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "", "Zoo", "é", "￮", "🛒", None], [300, 3, 20, 9, 1, 30, 12], k=600
    )
    documents = [
        (doc_id, "w\t" * rng.randrange(90), source)
        for doc_id, source in enumerate(sources)
    ]
    documents += [
        (None, "a\xa0b c", "hot"),
        (700, None, "mute"),
        (701, "w " * 20_000, "hot"),
        *documents[:5],
    ]
    usage = mix_sources(
        create_dataframe(spark, documents, DOCUMENTS_SCHEMA),
        round_robin_weights([1, 2, 3]),
        block_words=16,
    ).usage()
    assert_matches_targets(usage.collect(), documents)


def test_sample_matches_targets_without_python_udfs(spark, sample):
    usage = source_mix(spark, sample)
    assert_matches_targets(
        usage.collect(),
        query_table(sample, "documents", "SELECT doc_id, text, source FROM documents"),
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(usage))


def test_every_schedule_prefix_approximates_source_proportions(spark):
    block_counts = {"a": 2500, "b": 1500, "c": 990, "d": 10, "none": 0}
    schedule = build_source_schedule(
        create_dataframe(spark, block_counts.items(), "source_key string, blocks long")
    )
    slots = sorted(collect_rows(schedule.select("slot", "source_key", "block")))
    running_counts = Counter()
    for expected_slot, (slot, source, block) in enumerate(slots):
        assert (slot, block) == (expected_slot, running_counts[source])
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - (slot + 1) * count / 5000) <= 4
            for name, count in block_counts.items()
        )
    assert running_counts == Counter(block_counts)


def test_step_is_coprime_with_slot_count():
    assert all(
        math.gcd(find_golden_ratio_step(num_slots), num_slots) == 1
        for num_slots in [*range(300), 2**40, 6469693230]
    )


def test_spans_fill_fixed_size_blocks_deterministically(spark):
    documents = create_dataframe(
        spark,
        [(doc_id, "abc"[doc_id % 3], 5 + doc_id % 7) for doc_id in range(90)],
        "id long, source string, n int",
    )
    settings = {
        "weigh": weights_by_name({"a": 3, "b": 1}),
        "share": 0.8,
        "block_words": 10,
        "size": F.col("n"),
    }
    mix = mix_sources(documents, **settings)
    spans = mix.spans().collect()
    assert_contiguous([(span.slot, span.offset, span.words) for span in spans], 10)
    assert_contiguous(
        [((span.id, span.epoch), span.start, span.words) for span in spans], 11
    )
    assert (
        len({(span.slot, span.source) for span in spans})
        == len({span.slot for span in spans})
        == 43 + 15
    )
    assert_same_rows(
        collect_rows(mix_sources(documents.repartition(5), **settings).spans()),
        list(map(tuple, spans)),
    )

    copy_counts = Counter(row.id for row in mix.documents().collect())
    assert copy_counts == Counter(
        {row.id: int(row.taken / row.size + 0.5) for row in mix.usage().collect()}
    )
    assert mix.documents().columns == documents.columns


def test_duplicate_rows_are_distributed_across_partitions(
    spark, configure, many_partitions
):
    configure({"spark.sql.shuffle.partitions": "8"})
    duplicates_df = spark.range(4000).selectExpr("'a' AS source", "'two words' AS text")
    mix = mix_sources(duplicates_df, round_robin_weights([1]), block_words=10)
    spans = (
        mixing._build_shuffled_blocks(mix.rows, mix.sources, 10, 0)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_contiguous([(span.block, span.offset, span.words) for span in spans], 10)
    assert len({span.row_id for span in spans}) == len(spans) == 4000
    assert max(Counter(span.task for span in spans).values()) < 2400


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(
        create_dataframe(spark, [], DOCUMENTS_SCHEMA), round_robin_weights([1])
    )
    assert mix.usage().isEmpty() and mix.spans().isEmpty()
