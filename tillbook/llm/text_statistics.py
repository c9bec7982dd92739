"""Document-level text statistics used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillbook.llm.tasks import as_bytes, map_texts
from tillbook.llm.words import STOP_WORDS, split_words

_CONTINUATION_BYTES = range(0x80, 0xC0)
_BYTES_BY_STATISTIC = {
    "word_chars": set(range(256))
    - set(_CONTINUATION_BYTES)
    - set(string.whitespace.encode()),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
}
_BYTE_CLASSES = np.array(
    [
        [byte in byte_set for byte_set in _BYTES_BY_STATISTIC.values()]
        for byte in range(256)
    ],
    np.int64,
)

STATISTICS = (
    *_BYTES_BY_STATISTIC,
    "n_lines",
    "n_dup_lines",
    "n_words",
    "n_stop_words",
    "n_repeat_words",
)


def _count_lines(text: bytes) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines), len(lines) - len(set(lines))


def _count_repeated_words(codes: np.ndarray, vocabulary_size: int) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    bigrams = codes[:-2] * vocabulary_size + codes[1:-1]
    if vocabulary_size**3 > np.iinfo(np.int64).max:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * vocabulary_size + codes[2:]
    order = trigrams.argsort()
    sorted_trigrams = trigrams[order]
    is_duplicate = sorted_trigrams[1:] == sorted_trigrams[:-1]
    starts = np.concatenate([order[1:][is_duplicate], order[:-1][is_duplicate]])
    covered = np.zeros(len(codes), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return np.count_nonzero(covered)


def count_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute all `STATISTICS` for each text."""
    raw_texts = as_bytes(texts)
    words = split_words(texts)
    normalized_vocab = pc.ascii_lower(pc.ascii_rtrim(words.vocabulary, ".,"))
    is_stop_word = pc.is_in(
        normalized_vocab, pa.array(STOP_WORDS, normalized_vocab.type)
    ).to_numpy(zero_copy_only=False)
    columns = [
        *(
            np.array(
                [
                    np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                    for text in raw_texts
                ]
            )
            @ _BYTE_CLASSES
        ).T,
        *zip(*map(_count_lines, raw_texts)),
        np.diff(words.bounds),
        [np.count_nonzero(mask) for mask in words.by_text(is_stop_word[words.codes])],
        [
            _count_repeated_words(codes, len(words.vocabulary))
            for codes in words.by_text(words.codes.astype(np.int64))
        ],
    ]
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], STATISTICS
    )


def text_statistics(text: Column) -> Column:
    """Return a struct column of all `STATISTICS`. Every field is 0 for null or empty text."""
    return map_texts(
        text, count_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
