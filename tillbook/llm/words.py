"""Word tokenization on ASCII whitespace."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.tasks import byte_lengths

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The most common English, German, French and Spanish function words. Frequent in prose but rare in lists and menus.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it its not of on or
    our she so that the their there they this to was we were when which who will with would you

    aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat im ist mit nach nicht oder
    sich sie sind und von wie wird zu

    au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas plus pour que qui se sont sur un une à

    al como con del el este las lo los más no o para pero por su sus una y
    """.split())


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of several texts. `codes` index `vocabulary`; text i spans `bounds[i]:bounds[i + 1]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array with one value per word into one array per text."""
        return [values[start:stop] for start, stop in pairwise(self.bounds.tolist())]


def split_words(texts: pa.Array) -> EncodedWords:
    """Tokenize and dictionary-encode `texts`, so each distinct word can be processed once. Nulls are not allowed."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten()
    bounds = tokens.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = byte_lengths(words) > 0
    if not is_word.all():
        words = words.filter(is_word)
        bounds = bounds - np.searchsorted(np.flatnonzero(~is_word), bounds)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), bounds)
