"""Pipeline from raw documents to packed training sequences: two quality filters, deduplication, mixing and packing.

Each stage takes the Spark session, the previous stage's output, and the source directory containing the labels.
Its output is materialized to shared storage, so losing an executor never forces a completed stage to be recomputed.

Texts are never truncated. Null text is treated as empty, a null source is treated as a distinct source, and rows
with a null ID are processed like any other. Extra columns, regardless of name, pass through unchanged in all stages
except the last. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.mixing import mix_sources, round_robin_weights
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.packing import pack
from tillbook.llm.quality_classifier import fit_classifier, filter_by_quality
from tillbook.llm.quality_rules import fit_rules, measure
from tillbook.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    default_tokenizer,
)
from tillbook.llm.tables import read_table
from tillbook.llm.tokens import tokenize_into_pieces
from tillbook.sources.scratch import materialize, replace_materialized


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter with a byte-level quality classifier fit on the labels. Keeps duplicates; without labels, keeps all."""
    return filter_by_quality(
        docs, fit_classifier(docs, read_table(spark, sf_dir, "labels"))
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short (including null and empty), repetitive or anomalous texts. Duplicate rows get the same result."""
    return fit_rules(measure(docs), read_table(spark, sf_dir, "labels")).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row in each group of exact or near duplicates (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero to three times to match source weights of 1, 2, 3, assigned round-robin."""
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS)).documents()


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates. Return each piece's token IDs, sequence and offset."""
    pieces = tokenize_into_pieces(
        docs, default_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_dedup", deduplicate),
    ("source_mixing", mix),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the source directory and return the packed pieces."""
    first_stage, *remaining_stages = (stage for _, stage in STAGES)
    docs = materialize(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for stage in remaining_stages:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs
