"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are partitioned into blocks, and each block pair is scored in one task. The full score matrix
is never stored or sorted. Tasks emit histograms, which are merged to find the bin containing each query's k-th score.
That bin is the next pass's search range, until the k-th score is known. A final pass selects scores at or above it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.tasks import ship_package
from tillbook.operators.frames import top_n_per_group
from tillbook.sources.scratch import (
    materialize,
    short_lived_shuffles,
    replace_materialized,
)

SCORES_PER_BATCH = 1 << 19
MAX_EXACT_DOUBLE = 2**53
MAX_SCORE = 2**62 - 1

_HISTOGRAM_COLUMNS = ("query_id", "bin", "count", "low", "high")
_MATCH_COLUMNS = ("query_id", "vec_id", "score")


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to `floor(scale * x)`. Return null for a null vector or a null/inf/NaN component."""
    components = vector.cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(components, lambda x: F.floor(x * scale)))


def _to_column_vector(table: pa.Table, col_name: str) -> np.ndarray:
    return table[col_name].to_numpy()[:, None]


def _compute_histograms(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray, bins: int
) -> list[np.ndarray]:
    """Build a histogram of each query's in-range scores, pruning bins below this block's top `needed` scores."""
    low = _to_column_vector(queries, "low")
    high = _to_column_vector(queries, "high")
    row, column = np.nonzero(
        (scores >= low)
        & (scores <= high)
        & (ids != _to_column_vector(queries, "query_id"))
    )
    scores_in_range = scores[row, column]
    bin_idx = (
        row * bins
        + (scores_in_range - low[row, 0]) // ((high - low) // bins + 1)[row, 0]
    )
    counts = np.bincount(bin_idx, minlength=len(queries) * bins).reshape(-1, bins)
    bin_min = np.full(counts.size, MAX_SCORE)
    bin_max = np.full(counts.size, -MAX_SCORE)
    np.minimum.at(bin_min, bin_idx, scores_in_range)
    np.maximum.at(bin_max, bin_idx, scores_in_range)
    count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    top_idx = np.flatnonzero(
        (counts > 0) & (count_above < _to_column_vector(queries, "needed"))
    )
    return [
        queries["query_id"].to_numpy()[top_idx // bins],
        top_idx % bins,
        counts.flat[top_idx],
        bin_min[top_idx],
        bin_max[top_idx],
    ]


def _select_matches(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Select the matches above each query's k-th score, plus up to `needed` ties with the lowest ids."""
    kth_score = _to_column_vector(queries, "low")
    is_not_self = ids != _to_column_vector(queries, "query_id")
    is_tied = (scores == kth_score) & is_not_self
    row, column = np.nonzero(
        (scores > kth_score) & is_not_self
        | is_tied & (is_tied.cumsum(axis=1) <= _to_column_vector(queries, "needed"))
    )
    return [queries["query_id"].to_numpy()[row], ids[column], scores[row, column]]


@dataclass(frozen=True)
class _Tiling:
    """Block layout for the query-candidate cross join: `block_rows` vectors per block, zero-padded to `dimensions`."""

    candidate_blocks: int
    block_rows: int
    dimensions: int
    exact_type: type

    def _matrix(self, table: pa.Table) -> np.ndarray:
        vectors = table["vector"].combine_chunks()
        matrix = np.zeros((len(vectors), self.dimensions), self.exact_type)
        matrix[
            np.arange(self.dimensions) < vectors.value_lengths().to_numpy()[:, None]
        ] = vectors.flatten().to_numpy()
        return matrix

    def _scores(
        self, queries: pa.Table, candidates: pa.Table
    ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        """Yield (query batch, candidate ids in ascending order, score matrix) for each batch of queries."""
        if len(queries) and len(candidates):
            candidates = candidates.sort_by("vec_id")
            ids = candidates["vec_id"].to_numpy()
            matrix = self._matrix(candidates).T
            batch_size = max(1, SCORES_PER_BATCH // len(ids))
            for query_batch in (
                queries.slice(start, batch_size)
                for start in range(0, len(queries), batch_size)
            ):
                yield query_batch, ids, (self._matrix(query_batch) @ matrix).astype(
                    np.int64
                )

    def scan(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        summarize: Callable,
        output_cols: tuple[str, ...],
    ) -> DataFrame:
        """Score all query-candidate pairs and reduce them with `summarize` to the long-typed `output_cols`."""

        def score_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            schema = pa.schema([(name, pa.int64()) for name in output_cols])
            batches = (
                pa.record_batch(summarize(*args), schema)
                for args in self._scores(query_block, candidate_block)
            )
            return pa.Table.from_batches(batches, schema)

        block_counts = {
            "row": max(1, math.ceil(queries.count() / self.block_rows)),
            "column": self.candidate_blocks,
        }
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

        def group_by_tile(
            vectors: DataFrame, id_col: str, hash_axis: str, replicate_axis: str
        ):
            bucketed_df = vectors.withColumn(
                hash_axis, F.pmod(F.hash(id_col), F.lit(block_counts[hash_axis]))
            )
            replicated_df = bucketed_df.withColumn(
                replicate_axis,
                F.explode(
                    F.sequence(F.lit(0), F.lit(block_counts[replicate_axis] - 1))
                ),
            )
            return replicated_df.repartition(num_partitions, *block_counts).groupBy(
                *block_counts
            )

        tiles = group_by_tile(queries, "query_id", "row", "column").cogroup(
            group_by_tile(candidates, "row_id", "column", "row")
        )
        return tiles.applyInArrow(
            score_tile, ", ".join(f"{name} long" for name in output_cols)
        )


def _filter_valid_vectors(vectors: DataFrame, id_col: str) -> DataFrame:
    typed_df = vectors.select(
        F.col(id_col).cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(F.isnotnull(id_col) & F.forall("vector", F.isnotnull))


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimensionality and maximum L2 norm."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, dimensions, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(F.sqrt(squared_norm))
    ).first()
    return count, dimensions or 0, max_norm or 0.0


def _narrow_score_ranges(active_queries: DataFrame, histograms: DataFrame) -> DataFrame:
    """Narrow each query's range to the bin containing its k-th score, or its lowest score if it has fewer than k."""
    merged_df = histograms.groupBy("query_id", "bin").agg(
        F.sum("count").alias("count"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("query_id").orderBy(F.desc("bin"))
    )
    bins_df = merged_df.join(active_queries.select("query_id", "needed"), "query_id")
    bins_df = bins_df.withColumn(
        "needed", F.col("needed") - cumulative_count + F.col("count")
    ).filter("needed > 0")
    # If the entire bin is in the top k, its minimum is the k-th score.
    high = (
        F.when(F.col("count") <= F.col("needed"), F.col("low"))
        .otherwise(F.col("high"))
        .alias("high")
    )
    ranges_df = bins_df.groupBy("query_id").agg(
        F.min(F.struct("low", high, "needed")).alias("range")
    )
    return (
        active_queries.select("query_id", "vector")
        .join(ranges_df, "query_id")
        .select("query_id", "vector", "range.*")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bins: int = 1024,
    block_values: int = 1 << 22,
) -> DataFrame:
    """Find the top `k` `candidates` (vec_id, vector) by inner product for each row of `queries` (query_id, vector).

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`. Vectors must hold integers; see `quantize`. Ties are
    broken by lowest id, self-matches are excluded, and a query with fewer than `k` candidates returns all of them.
    Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded. Duplicate candidates
    are ranked separately, while queries are deduplicated by id, keeping the lexicographically smallest vector. Extra
    columns are ignored. Raises `ValueError` if the vector norms are large enough that a score could overflow. Each
    block holds about `block_values` components.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1 and bins at least 2")
    spark = queries.sparkSession
    ship_package(spark)
    candidates = materialize(
        _filter_valid_vectors(candidates, "vec_id").withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )
    queries = materialize(
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
    )
    (num_candidates, dimensions, max_norm), (_, query_dimensions, max_query_norm) = (
        _compute_vector_stats(candidates),
        _compute_vector_stats(queries),
    )
    score_bound = math.ceil(max_norm * max_query_norm * (1 + 1e-9))
    if score_bound > MAX_SCORE:
        raise ValueError(
            "these vectors are so long that their inner products might not fit 64 bits"
        )

    dimensions = max(1, dimensions, query_dimensions)
    block_rows = max(1, block_values // dimensions)
    candidate_blocks = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_candidates / block_rows)
    )
    tiling = _Tiling(
        candidate_blocks,
        block_rows,
        dimensions,
        np.float64 if score_bound < MAX_EXACT_DOUBLE else np.int64,
    )

    initial_state = {"low": -score_bound - 1, "high": score_bound, "needed": k}
    state_df = replace_materialized(
        queries,
        queries.withColumns(
            {name: F.lit(value).cast("long") for name, value in initial_state.items()}
        ),
    )
    with short_lived_shuffles(spark):
        while not (active_queries := state_df.filter("low < high")).isEmpty():
            histograms = tiling.scan(
                active_queries,
                candidates,
                lambda *args: _compute_histograms(*args, bins),
                _HISTOGRAM_COLUMNS,
            )
            state_df = replace_materialized(
                state_df,
                state_df.filter("low = high").unionByName(
                    _narrow_score_ranges(active_queries, histograms)
                ),
            )

    matches = tiling.scan(state_df, candidates, _select_matches, _MATCH_COLUMNS)
    ranked_df = top_n_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
