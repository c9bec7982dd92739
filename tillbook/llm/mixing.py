"""Mixing sources to target weights along a low-discrepancy schedule, in built-in functions only.

Each source's documents are shuffled, laid end to end (again, reshuffled, if it is needed more than once) and cut into
blocks of equally many words. The mix is a row of slots. Slot i draws the golden-ratio point i / φ mod 1, the sources'
cumulative shares say whose point that is, and a source's n-th slot receives its n-th block. Such points fill the unit
interval evenly, so every stretch of the mix, not only the whole, is close to the target proportions.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.rows import materialize_with_row_ids, unwrap_rows
from tillbook.llm.words import word_count
from tillbook.operators.joins import join_dimension
from tillbook.operators.running import (
    assign_ids,
    sum_before,
    with_window_measures,
    with_range_window_measures,
    with_global_window_measures,
)
from tillbook.sources.scratch import materialize

# The slots of a source are ranked in 2 ** RANGE_BITS ranges, so no task holds a whole source.
RANGE_BITS = 12
POINTS_PER_BUCKET = 1024

Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: Mapping[str, float], otherwise: float = 0.0) -> Weighting:
    """Weigh the named sources as given, and all others, the null source included, as `otherwise`."""
    table = F.map_from_arrays(
        F.lit(list(weights)).cast("array<string>"),
        F.lit([*map(float, weights.values())]),
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(table[F.col("source")], F.lit(float(otherwise)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Deal `weights` out again and again to the sources in code point order, with the null source last."""

    def weigh(sources: DataFrame) -> DataFrame:
        numbered = assign_ids(sources, "turn", [F.asc_nulls_last("source")], first=0)
        turn = (F.col("turn") % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.get(F.lit([*map(float, weights)]), turn)
        ).drop("turn")

    return weigh


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Share the budget by weight, with what exceeds a source's cap reshared among the others.

    The outcome is `min(cap, weight * level)`. Supposing the first k sources by cap over weight to be capped gives a
    lower bound on the level, which is exact for the right k. The level is thus their maximum and needs no iteration.
    """
    sources = sources.withColumn("cap", F.col("source_size") * max_epochs)
    has_weight = F.col("weight") > 0
    total, all_caps, lightest = sources.agg(
        F.sum("source_size"), F.sum(F.when(has_weight, F.col("cap"))), F.min("weight")
    ).first()
    if (lightest or 0) < 0:
        raise ValueError("weights must not be negative")
    roomiest_first = with_global_window_measures(
        sources.filter(has_weight),
        [F.desc(F.col("cap") / F.col("weight")), "source_key"],
        roomier_caps=sum_before(F.col("cap")),
        roomier_weight=sum_before(F.col("weight")),
    )
    capped = F.lit(all_caps or 0) - F.col("roomier_caps") - F.col("cap")
    bound = ((total or 0) * share - capped) / (
        F.col("roomier_weight") + F.col("weight")
    )
    level = roomiest_first.agg(F.max(bound)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(F.col("cap").cast("double"), F.col("weight") * level)
    ).drop("cap")


def find_golden_ratio_step(slots: int) -> int:
    """The step near `slots / φ` that visits all of `range(slots)` and spreads its visits most evenly.

    The discrepancy of the points `i * step mod slots` grows with the terms of the continued fraction of step / slots.
    """

    def unevenness(step: int) -> int:
        terms, remainder = 0, slots
        while step:
            terms, remainder, step = terms + remainder // step, step, remainder % step
        return terms

    ideal = round(slots * (math.sqrt(5) - 1) / 2)
    steps = (
        step
        for step in range(max(1, ideal - 100), min(slots, ideal + 100) + 1)
        if math.gcd(step, slots) == 1
    )
    return min(steps, key=lambda step: (unevenness(step), abs(step - ideal)), default=1)


def _div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def _explode_overlapping_blocks(first: Column, end: Column, size: int) -> Column:
    """A row for each block of `size` that the range from `first` to just before `end` touches."""
    return F.explode(F.sequence(_div(first, size), _div(end - 1, size)))


def build_source_schedule(sources: DataFrame) -> DataFrame:
    """For sources (source_key, blocks), the source of each `slot` and which of its slots that is, as `block`.

    The points lie on a lattice with one point per block, so every source gets exactly its number of blocks.
    """
    shares = with_global_window_measures(
        sources.filter("blocks > 0"), ["source_key"], low=sum_before(F.col("blocks"))
    )
    low = F.col("low")
    high = F.col("low") + F.col("blocks")
    buckets = shares.select(
        "source_key",
        "low",
        "blocks",
        _explode_overlapping_blocks(low, high, POINTS_PER_BUCKET).alias("bucket"),
    )

    slots = sources.agg(F.sum("blocks")).first()[0] or 0
    point = (
        F.col("id").cast("decimal(19, 0)")
        * find_golden_ratio_step(slots)
        % max(slots, 1)
    ).cast("long")
    points = sources.sparkSession.range(slots).select(
        F.col("id").alias("slot"), point.alias("point")
    )
    drawn = points.withColumn("bucket", _div(F.col("point"), POINTS_PER_BUCKET)).join(
        buckets, "bucket"
    )
    drawn = drawn.filter((low <= F.col("point")) & (F.col("point") < high)).select(
        "slot", "source_key"
    )
    stretch = _div(F.col("slot"), (slots >> RANGE_BITS) + 1)
    ranked = with_window_measures(
        materialize(drawn), ["source_key"], stretch, ["slot"], rank=sum_before(F.lit(1))
    )
    return ranked.withColumnRenamed("rank", "block")


def _build_shuffled_blocks(
    rows: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """The spans of documents that make up the blocks of each source, up to its `quota` of words.

    Documents are laid out in even sort ranges, which split a large source and a run of equal rows alike.
    """
    quotas = sources.filter("quota > 0").select(
        "source_key", "quota", F.expr("(quota - 1) div source_size AS last")
    )
    drawn = join_dimension(rows.filter("size > 0").drop("row"), quotas, "source_key")
    passes = drawn.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("last").cast("int")))
    )
    passes = passes.withColumn(
        "draw", F.xxhash64("content", "epoch", F.lit(seed))
    ).drop("content", "last")
    laid = with_range_window_measures(
        passes,
        ["source_key"],
        ["epoch", "draw", "row_id"],
        first=sum_before(F.col("size")),
    )

    first = F.col("first")
    end = F.least(F.col("first") + F.col("size"), F.col("quota"))
    cut = laid.filter("first < quota").withColumn(
        "block", _explode_overlapping_blocks(first, end, block_words)
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(first, block_start)
    return cut.select(
        "source_key",
        "block",
        (span_start - block_start).alias("offset"),
        "row_id",
        "epoch",
        (span_start - first).alias("start"),
        (F.least(end, block_start + block_words) - span_start).alias("words"),
    )


@dataclass(frozen=True)
class Mix:
    """A planned mix, which can be read as spans in training order, as words used, or as whole documents."""

    rows: DataFrame
    sources: DataFrame
    placed: DataFrame

    def spans(self) -> DataFrame:
        """A row per span: the document's columns, and that `words` words from `start` go to `offset` in `slot`.

        All columns are repeated for every span, so give long texts an id and a size and join them where needed.
        """
        spans = join_dimension(self.placed, self.rows.select("row_id", "row"), "row_id")
        return unwrap_rows(spans, "slot", "offset", "epoch", "start", "words")

    def _taken(self) -> DataFrame:
        taken = self.placed.groupBy("row_id").agg(F.sum("words").alias("taken"))
        return self.rows.join(taken, "row_id", "left").fillna({"taken": 0})

    def usage(self) -> DataFrame:
        """Every document with its `size`, `source_size`, its source's `target` and the words `taken`, with repeats."""
        described = join_dimension(
            self._taken(),
            self.sources.select("source_key", "source_size", "target"),
            "source_key",
        )
        return unwrap_rows(described, "size", "source_size", "target", "taken")

    def documents(self) -> DataFrame:
        """Whole documents, once for each time that the mix takes at least half of their words."""
        copies = F.expr("int((2 * taken + size) div (2 * size))")
        used = self._taken().filter("taken > 0")
        return used.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select(
            "row.*"
        )


def mix_sources(
    documents: DataFrame,
    weigh: Weighting,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `share` times all words of `documents`, in which no document is used over `max_epochs` times.

    Documents need a `source` and a `text`, or any other `size` such as a token count. Each source gives its target,
    rounded to whole words, and reruns agree. Null is a source like any other. A document without words is never
    taken, and a source without words has the target 0. Repeated rows are separate documents, ids play no part, and
    columns named like those of a result are replaced in it. No documents give an empty mix.
    """
    if share < 0 or min(max_epochs, block_words) < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and block_words must be positive"
        )
    size = (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    source = F.col("source").cast("string")
    rows = materialize_with_row_ids(
        documents,
        source_key=F.coalesce(F.concat(F.lit("+"), source), F.lit("")),
        size=size,
    )

    sizes = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    named = sizes.withColumn(
        "source", F.expr("if(source_key = '', NULL, substring(source_key, 2))")
    )
    sources = _with_targets(materialize(weigh(materialize(named))), share, max_epochs)
    quota = F.round("target").cast("long")
    sources = materialize(
        sources.withColumns(
            {"quota": quota, "blocks": _div(quota + block_words - 1, block_words)}
        )
    )

    blocks = _build_shuffled_blocks(rows, sources, block_words, seed)
    return Mix(
        rows,
        sources,
        blocks.join(build_source_schedule(sources), ["source_key", "block"]),
    )
