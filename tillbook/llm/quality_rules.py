"""Document quality filtering using text statistics, two heuristic rules and an isolation forest for other outliers."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.isolation_forest import IsolationForest
from tillbook.llm.rows import sample_rows
from tillbook.llm.tables import clean_quality_labels
from tillbook.llm.tasks import SLICE_BYTES, apply_in_slices, map_texts, ship_package
from tillbook.llm.text_statistics import STATISTICS, count_statistics, text_statistics
from tillbook.operators.joins import join_dimension
from tillbook.sources.scratch import materialize, delete_materialized

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Isolation forest features: (numerator, denominator, floor). Variation below the floor is normal in prose, so ratios
# are clipped to it; otherwise a single duplicate line or acronym could make a good document an outlier.
RATIOS = (
    ("word_chars", "n_words", 0.0),
    ("n_stop_words", "n_words", 0.0),
    ("n_punctuation", "word_chars", 0.0),
    ("n_capitals", "word_chars", 0.1),
    ("n_symbols", "n_words", 0.05),
    ("n_repeat_words", "n_words", 0.2),
    ("n_dup_lines", "n_lines", 0.3),
)

SCORE_STEPS = 1000
UNCALIBRATED_THRESHOLD = 0.64
# Cost of rejecting a good document, relative to accepting a bad one.
FALSE_REJECTION_COST = 2


def fails_base_rules(
    statistics: Column | Mapping[str, np.ndarray],
) -> Column | np.ndarray:
    """Return whether a text is too short or too repetitive."""
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _statistics_to_numpy(statistics: pa.StructArray) -> dict[str, np.ndarray]:
    return {name: statistics.field(name).to_numpy() for name in STATISTICS}


def _compute_ratio_features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            np.maximum(counts[num] / np.maximum(counts[denom], 1), floor)
            for num, denom, floor in RATIOS
        ]
    )


class QualityRules(NamedTuple):
    """A fitted isolation forest and the maximum accepted anomaly score."""

    forest: IsolationForest
    threshold: float = UNCALIBRATED_THRESHOLD

    def anomaly_score(self, statistics: Column) -> Column:
        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.forest.anomaly_scores(
                    _compute_ratio_features(_statistics_to_numpy(batch))
                )
            )

        ship_package(SparkSession.active())
        return F.arrow_udf(score_batch, "double")(statistics)

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add `base_failed`, `anomaly_score` and `kept` to a DataFrame with a `statistics` column."""
        statistics = F.col("statistics")
        scored_df = stats_df.withColumns(
            {
                "base_failed": fails_base_rules(statistics),
                "anomaly_score": self.anomaly_score(statistics),
            }
        )
        return scored_df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("anomaly_score") <= self.threshold)
        )

    def _accepts(self, texts: pa.Array) -> pa.Array:
        counts = _statistics_to_numpy(apply_in_slices(count_statistics, texts))
        return pa.array(
            ~fails_base_rules(counts)
            & (
                self.forest.anomaly_scores(_compute_ratio_features(counts))
                <= self.threshold
            )
        )

    def keep(self, documents: DataFrame) -> DataFrame:
        """Filter to rows whose `text` passes the rules, without a shuffle. Preserves all columns and duplicates."""
        return documents.filter(
            map_texts(F.col("text"), self._accepts, "boolean", 16 * SLICE_BYTES)
        )


def measure(documents: DataFrame) -> DataFrame:
    """Compute `statistics` over each row's full `text` and materialize them with `doc_id`.

    Null or empty text has no words, so it fails the base rules. Null ids and duplicate rows are processed like any
    other row. Extra columns are ignored.
    """
    return materialize(
        documents.select("doc_id", text_statistics(F.col("text")).alias("statistics"))
    )


def calibrate_threshold(histogram: Sequence[tuple[int, bool, int]]) -> float:
    """Return the lowest-cost threshold for a histogram of (score bin in `SCORE_STEPS`, is good, document count).

    Ties go to the threshold closest to `UNCALIBRATED_THRESHOLD`, which is also the result when there are no labels.
    """
    costs = np.zeros(SCORE_STEPS + 1, np.int64)
    for score_bin, is_good, doc_count in histogram:
        if is_good:
            costs[:score_bin] += FALSE_REJECTION_COST * doc_count
        else:
            costs[score_bin:] += doc_count
    best_thresholds = np.flatnonzero(costs == costs.min()) / SCORE_STEPS
    return float(
        best_thresholds[np.abs(best_thresholds - UNCALIBRATED_THRESHOLD).argmin()]
    )


def fit_rules(
    stats_df: DataFrame,
    labels: DataFrame,
    num_trees: int = 200,
    rows_per_tree: int = 64,
    seed: int = 0,
) -> QualityRules:
    """Fit the forest on `measure` output that passes the base rules, then calibrate it on `labels` (doc_id, quality).

    Trains on a hash-based sample of at most `num_trees * rows_per_tree` labelled documents, including unlabelled ones
    if there are too few labels. Keep trees small so that each kind of low-quality text is rare enough to be isolated.
    The threshold is calibrated on a score histogram of the full labelled set. An empty forest detects no anomalies.
    """
    statistics = F.col("statistics")
    passing_df = join_dimension(
        stats_df.filter(~fails_base_rules(statistics)),
        clean_quality_labels(labels),
        "doc_id",
        "left",
    )
    labelled_df = materialize(passing_df.filter(F.isnotnull("good")))
    sample_df = sample_rows(
        labelled_df if labelled_df.count() >= rows_per_tree else passing_df,
        num_trees * rows_per_tree,
        seed,
    )
    features = _compute_ratio_features(
        _statistics_to_numpy(sample_df.select(statistics).toArrow()[0].combine_chunks())
    )
    rules = QualityRules(IsolationForest.fit(features, num_trees, rows_per_tree, seed))

    score_bin = F.ceil(rules.anomaly_score(statistics) * SCORE_STEPS).alias("step")
    histogram = (
        labelled_df.select(score_bin, "good").groupBy("step", "good").count().collect()
    )
    delete_materialized(labelled_df)
    return rules._replace(threshold=calibrate_threshold(histogram))
