"""Tokenize documents and split them into pieces that fit in a training sequence."""

import string
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.tasks import byte_lengths, map_texts
from tillbook.llm.words import split_words

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = "array<struct<start: long, length: long, ids: binary>>"
_PIECES_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "length": pa.int64(), "ids": pa.binary()})
)
_ID_LIST_ARROW_TYPE = pa.large_list(pa.uint32())

SLICE_BYTES = 1 << 22
MAX_CACHE_BYTES = 1 << 25

# A *plain* word consists of these letters, optionally followed by these punctuation characters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "")
_PROBE_TEXT = (
    f" It's  a\ttest ,\n\nof 12 3 e\u0301 \u0301\r\n\x0b\x0c{_LETTERS}{_PUNCTUATION} "
    + " Word".join(_PUNCTUATION)
)


def _split_punctuation(words: pa.Array) -> pa.Array:
    """Return two parts per word: (lowercased stem, trailing punctuation) for plain words, otherwise (word, "")."""
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    is_plain = byte_lengths(stems) + byte_lengths(suffixes) == byte_lengths(words)
    parts = [
        pc.if_else(is_plain, pc.utf8_lower(stems), words),
        pc.if_else(is_plain, suffixes, pa.scalar("", suffixes.type)),
    ]
    return pa.concat_arrays(parts).take(
        np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    )


def _concat_lists(lists: pa.LargeListArray, bounds: np.ndarray) -> pa.LargeListArray:
    """Concatenate the lists between consecutive `bounds` without copying their values."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(bounds), lists.values)


class Encoder:
    """A tokenizer wrapper that caches token ids per word when doing so does not change the output.

    Caching is safe for tokenizers that lowercase, drop whitespace and split on punctuation, which is checked with a
    probe text. Other tokenizers, such as byte-level ones, fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._model = self._tokenizer.model
        self._parts = pa.array([], pa.large_string())
        self._part_ids = pa.array([], _ID_LIST_ARROW_TYPE)
        self._by_word = False
        if pre_tokenizer := self._tokenizer.pre_tokenizer:
            self._spelling = {
                ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
                for letter in _LETTERS
            }
            added_tokens = [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
            probe = " ".join(
                [
                    _PROBE_TEXT,
                    *added_tokens,
                    *(f"x{content}x" for content in added_tokens),
                ]
            )
            self._by_word = self._encode_by_word(pa.array([probe])).to_pylist() == [
                self._ids(probe)
            ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _part(self, part: str) -> list[int]:
        """Encode a word part. Stems skip normalization and pre-tokenization, which account for most of the cost."""
        if part.strip(_LETTERS):
            return self._ids(part)
        return [
            token.id for token in self._model.tokenize(part.translate(self._spelling))
        ]

    def _learn(self, parts: pa.Array) -> None:
        token_ids = pa.array(
            map(self._part, parts.to_numpy(zero_copy_only=False)), _ID_LIST_ARROW_TYPE
        )
        self._parts = pa.concat_arrays([self._parts, parts])
        self._part_ids = pa.concat_arrays([self._part_ids, token_ids])

    def _encode_by_word(self, texts: pa.Array) -> pa.LargeListArray:
        if self._parts.nbytes + self._part_ids.nbytes > MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            self._parts, self._part_ids = (
                cached[: len(cached) // 2] for cached in (self._parts, self._part_ids)
            )
        words = split_words(texts)
        parts = _split_punctuation(
            words.vocabulary.cast(pa.large_string())
        ).dictionary_encode()
        # Look up cache entries in the batch, rather than the reverse, to build the hash table on the smaller side.
        batch_idx = pc.index_in(self._parts, parts.dictionary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(parts.dictionary), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._parts) + np.arange(len(cache_misses))
        self._learn(parts.dictionary.take(cache_misses))
        ids_by_word = _concat_lists(
            self._part_ids.take(cache_idx[parts.indices.to_numpy()]),
            np.arange(0, len(parts) + 1, 2),
        )
        return _concat_lists(ids_by_word.take(words.codes), words.bounds)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return each text's token ids, identical to the tokenizer's output with `add_special_tokens=False`."""
        return (
            self._encode_by_word(texts)
            if self._by_word
            else pa.array(map(self._ids, texts.to_pylist()), _ID_LIST_ARROW_TYPE)
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: Broadcast) -> Encoder:
    """Return the worker's encoder, reusing it and its word cache across the tasks of a job."""
    return Encoder(definition.value)


def _split_token_ids(ids: np.ndarray, max_length: int) -> list[tuple[int, int, bytes]]:
    pieces = (
        (start, ids[start : start + max_length])
        for start in range(0, len(ids), max_length)
    )
    return [
        (start, len(piece), piece.astype(TOKEN_ID_DTYPE).tobytes())
        for start, piece in pieces
    ]


def _pieces(
    definition: Broadcast, max_length: int, end_id: int, texts: pa.Array
) -> pa.Array:
    encoded = _get_cached_encoder(definition).encode(texts)
    ids_by_text = np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1])
    return pa.array(
        [
            _split_token_ids(np.append(ids, np.uint32(end_id)), max_length)
            for ids in ids_by_text
        ],
        _PIECES_ARROW_TYPE,
    )


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize `documents` (doc_id, text), append `end_id`, and split each into pieces of at most `max_length` tokens.

    Returns `doc_id`, `piece` (0-based), `start`, `length` and `ids` (little-endian uint32). Null or empty text yields
    only `end_id`. Null ids and duplicate rows are processed like any other row, and extra columns are ignored.
    `tokenizer_file` must be in the `tokenizers` library format and only needs to exist on the driver.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    pieces = map_texts(
        F.col("text"),
        partial(_pieces, definition, max_length, end_id),
        PIECES_SCHEMA,
        SLICE_BYTES,
    )
    exploded_df = documents.select(
        "doc_id", F.posexplode_outer(pieces).alias("piece", "cut")
    )
    return exploded_df.select("doc_id", "piece", "cut.*")
