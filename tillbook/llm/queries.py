"""Queries that run the corpus operators on the full tables in a source directory, using production settings."""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.html_text import extract_main_text
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.mixing import mix_sources, round_robin_weights
from tillbook.llm.near_duplicates import ChosenPathConfig, find_near_duplicates
from tillbook.llm.packing import pack
from tillbook.llm.quality_classifier import (
    ACCEPTANCE_THRESHOLD,
    fit_classifier,
    is_held_out,
    quality_score,
)
from tillbook.llm.quality_rules import fit_rules, measure
from tillbook.llm.tables import read_table
from tillbook.llm.tokens import tokenize_into_pieces
from tillbook.llm.top_k import quantize, top_k
from tillbook.llm.warc_captures import build_page_inventory, page_records
from tillbook.llm.warc_files import read_archives, write_archives
from tillbook.llm.words import word_count
from tillbook.sources.scratch import materialize

SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def default_tokenizer() -> str:
    """Return the path of the default tokenizer for packing, based on the TOKENIZER_DIR environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def archive_pages(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Export `pages` as WARC archives to a new `output_dir`, then read them back and return a page inventory."""
    write_archives(
        page_records(read_table(spark, source, "pages"), datetime.now(UTC)), output_dir
    )
    return build_page_inventory(read_archives(spark, output_dir))


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the licences declared in each document and their highest restriction level."""
    return scan_licenses(read_table(spark, source, "documents"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Fit a byte-level classifier on the training split and predict each document's probability of being good."""
    documents = read_table(spark, source, "documents")
    model = fit_classifier(documents, read_table(spark, source, "labels"))
    held_out = is_held_out(F.col("doc_id"))
    score = quality_score(F.col("text"), model)
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def near_duplicate_groups(
    spark: SparkSession, source: str, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicates(
        read_table(spark, source, "documents"), ChosenPathConfig(shingle_words, percent)
    )


def nearest_vectors(
    spark: SparkSession, source: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top `k` neighbours by quantized inner product for embeddings with ids divisible by `query_every`."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % query_every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k(queries, vectors, k)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_table(spark, source, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack tokenized documents into training sequences and return each piece's position and token id checksum."""
    documents = read_table(spark, source, "documents")
    pieces = tokenize_into_pieces(
        documents,
        tokenizer_file or default_tokenizer(),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count the words used from each document in a corpus-sized mix with round-robin source weights of 1, 2, 3."""
    sizes_df = read_table(spark, source, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    usage_df = mix_sources(
        sizes_df, round_robin_weights(SOURCE_WEIGHTS), size=F.col("size")
    ).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the isolation forest."""
    stats_df = measure(read_table(spark, source, "documents"))
    scored_df = fit_rules(stats_df, read_table(spark, source, "labels")).judge(stats_df)
    stat_cols = [
        f"statistics.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    return scored_df.select(
        "doc_id", *stat_cols, "base_failed", "kept", "anomaly_score"
    )
