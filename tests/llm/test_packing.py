import math
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import query_table, assert_contiguous, create_dataframe, prose
from tillbook.llm import tokens
from tillbook.llm.grouping_search import PackingProblem
from tillbook.llm.packing import (
    IslandSearchConfig,
    assemble_sequences,
    pack,
    run_island,
)
from tillbook.llm.queries import default_tokenizer, packed_pieces
from tillbook.llm.tokens import Encoder, tokenize_into_pieces

# Best-fit decreasing performs poorly when only two or three pieces fit in a sequence.
HARD_TO_PACK_LENGTHS = np.random.default_rng(0).integers(250, 500, 300)


def compute_expected_pieces(documents: list[tuple], max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = []
    for doc_id, text in documents:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece_tokens = token_ids[start : start + max_length]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_across_cache_evictions(monkeypatch, vocabulary):
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 2000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text("utf-8")
    rng = random.Random(0)
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *" \n\r\t\x0b\x0c\x00\x1c\x85\xa0́ ΣİßeA1.'🛒東",
        "'s",
        "word",
        "É",
        "!?",
        "<|endoftext|>",
    ]
    for count in (0, 200, 200, 200):
        texts = [
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randrange(25)))
                for _ in range(count)
            ),
            "x" * 30 * count,
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_offspring_are_valid_packings_and_evolution_beats_best_fit_decreasing():
    problem = PackingProblem(HARD_TO_PACK_LENGTHS, 1000)
    rng = np.random.default_rng(0)
    parents = [problem.founder(noise_level, rng) for noise_level in (0, 0.5)]
    population = problem.evolve([], 6, 150, rng)
    for packing in [
        *parents,
        problem.cross(*parents, rng),
        problem.mutate(parents[0], rng),
        *population,
    ]:
        assert (
            packing.min() == 0
            and 0 < problem.fills(packing).min() <= problem.fills(packing).max() <= 1000
        )
    assert (
        problem.fewest_bins
        <= problem.cost(population[0])[0]
        <= 0.95 * problem.cost(parents[0])[0]
    )


def test_island_adopts_better_migrant_and_forwards_it_to_next_island():
    lengths = [[4, 4, 3, 3, 3, 3]] * 2
    resident = [0, 0, 1, 1, 1, 2]
    migrant = [0, 1, 0, 0, 1, 1]
    input_table = pa.table(
        {
            "pool": [5, 5],
            "island": [2, 2],
            "lengths": lengths,
            "packings": [[resident], [migrant]],
        }
    )
    result = run_island(
        input_table, 10, IslandSearchConfig(islands=3, births_per_epoch=0), epoch=1
    ).to_pylist()
    assert [(row["island"], row["packings"][0]) for row in result] == [
        (2, migrant),
        (0, migrant),
    ]


def test_pooled_packing_beats_greedy_and_is_deterministic(spark, many_partitions):
    pieces_df = create_dataframe(
        spark,
        enumerate(HARD_TO_PACK_LENGTHS.tolist()),
        "row_id long, length long, offset string",
    )
    config = IslandSearchConfig(pool_size=110)
    packed_rows = collect_rows(pack(pieces_df, 1000, config))
    assert sorted(row[:2] for row in packed_rows) == list(
        enumerate(HARD_TO_PACK_LENGTHS)
    )
    assert_contiguous(
        [(sequence, offset, length) for _, length, sequence, offset in packed_rows],
        1000,
    )
    greedy_packing = PackingProblem(HARD_TO_PACK_LENGTHS, 1000).founder(
        0, np.random.default_rng(0)
    )
    assert len({row[2] for row in packed_rows}) < len(set(greedy_packing))
    assert_same_rows(
        collect_rows(pack(pieces_df.repartition(3), 1000, config)), packed_rows
    )


def test_sequences_preserve_tokens_of_edge_case_documents(spark):
    rng = random.Random(1)
    documents = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, prose(rng, 5000)),
    ]
    documents += [(6, prose(rng, 9))] * 3
    pieces_df = tokenize_into_pieces(
        create_dataframe(spark, documents, "doc_id long, text string, ids string"),
        default_tokenizer(),
        64,
        1,
    )
    sequences = assemble_sequences(pack(pieces_df, 64)).collect()
    assert all(len(row.ids) == 4 * row.length <= 4 * 64 for row in sequences)
    actual = [
        (
            doc_id,
            piece_index,
            64 * piece_index,
            length,
            bytes(row.ids[4 * offset : 4 * (offset + length)]),
        )
        for row in sequences
        for offset, length, doc_id, piece_index in row.pieces
    ]
    assert_same_rows(actual, compute_expected_pieces(documents, 64))


@pytest.mark.parametrize("lengths", [[], [None, 0]])
def test_pack_handles_empty_input_and_null_or_zero_lengths(spark, lengths):
    assert_same_rows(
        collect_rows(pack(create_dataframe(spark, zip(lengths), "length int"), 8)),
        [(n, 0, 0) for n in lengths],
    )


def test_pack_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="capacity"):
        pack(create_dataframe(spark, [(9,)], "length int"), 8)


def test_packing_is_near_optimal_on_sample_data(spark, generated):
    documents = query_table(
        generated("sf0.01"), "documents", "SELECT doc_id, text FROM documents"
    )
    packed_rows = collect_rows(packed_pieces(spark, generated("sf0.01")))
    expected = [
        (*piece, zlib.crc32(token_bytes))
        for *piece, token_bytes in compute_expected_pieces(documents, 4096)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert_contiguous(
        [
            (sequence, offset, length)
            for _, _, _, length, _, sequence, offset in packed_rows
        ],
        4096,
    )
    assert (
        len({row[5] for row in packed_rows})
        <= math.ceil(sum(row[3] for row in packed_rows) / 4096) + 1
    )
