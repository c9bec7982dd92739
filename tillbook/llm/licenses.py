"""Sentence-based licence detection (German, Manabe and Inoue, 2010), using only built-in Spark functions.

Each text is split into sentences, which are normalised and looked up in a catalogue of known licence sentences. The
resulting sequence of sentence IDs is matched against ordered rules. Only whole sentences match, which avoids false
positives on text that merely mentions or denies a licence.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.license_catalogue import (
    CATEGORIES,
    RIGHTS_RESERVED,
    Catalogue,
    default_catalogue,
)
from tillbook.operators.records import any_of

# Sentence delimiters: closing punctuation before whitespace (except "v."), a colon at the end of a line, a line with
# no letters or digits, and the comma before the version clause of a GNU header.
SENTENCE_END = (
    r"(?=[.!?;:,\n])(?:[.!?;](?<!\bv\.)[\"')]*(?=\s|$)|:(?=\h*\R)|\n[^\p{L}\p{N}\n]*+(?=\n)"
    r"|,(?<=foundation,)(?=\W++(?:either\W++)?version))"
)

# Prefixes stripped before lookup: a list number, a copyright line, the sentence subject, or a named copyright holder.
_SENTENCE_PREFIX = (
    r"^\P{L}*+(?:copyright\b.{0,120}?(?=all\W++rights\W++reserved)"
    r"|th(?:is|e|ese)\W++(?:\w++\W++){1,3}?(?:is|are)\W++(?:free\W++software\W++)?"
    r"|(?:neither\W++)?the\W++names?\W++of\b(?s:.{1,200}?)\bmay\W++(?:not\W++)?(?=be\W++used\W++to\W++endorse))?"
)
# Phrases that introduce a licence name, such as "released under" or an SPDX tag.
_NOTICE = (
    r"^(?:(?:(?:licen[sc]ed|released|distributed|published|provided|(?:made\W++)?available)\W++under|subject\W++to)"
    r"(?:\W++the\W++terms\W++of)?\b|(?:spdx-license-identifier|licen[sc]e)\h*:)"
)
# Tokens that do not distinguish licences: punctuation, whitespace, the "v" and ".0" of a version, and stop words.
_NOISE = (
    r"\.0\b(?<=\d\.0)|v(?=\d)"
    r"|(?:[^\p{L}\p{N}+]++|^)(?:(?:the|an?|gnu|licen[sc]e|version|v|international|unported)(?![a-z0-9]))?"
)

_RULES_SCHEMA = "array<struct<license: string, strictness: int, pattern: string>>"


def normalise(sentence: Column) -> Column:
    """Normalise a lower-cased sentence into a lookup key, ignoring formatting, comment markers and its subject."""
    sentence_body = F.regexp_replace(
        F.regexp_replace(sentence, _SENTENCE_PREFIX, ""), _NOTICE, "licensed under "
    )
    return F.regexp_replace(sentence_body, _NOISE, "")


def _sentence_variants(sentence: Column) -> Column:
    """Return the full sentence, the sentence without its first line, and each individual line.

    All variants are needed because a line break may either wrap a sentence or end it.
    """
    without_first_line = F.substr(sentence, F.instr(sentence, "\n") + 1)
    variants = F.array_distinct(
        F.concat(F.array(sentence, without_first_line), F.split(sentence, "\n"))
    )
    return F.when(sentence.contains("\n"), variants).otherwise(F.array(sentence))


def _build_sentence_lookup(spark: SparkSession, catalogue: Catalogue) -> DataFrame:
    wordings_by_id = F.from_json(
        F.lit(json.dumps(dict(catalogue.sentences))), "map<string, array<string>>"
    )
    sentences_df = spark.range(1, numPartitions=1).select(
        F.explode(wordings_by_id).alias("sentence_id", "wordings")
    )
    wordings_df = sentences_df.select(
        "sentence_id", F.explode("wordings").alias("wording")
    )
    return wordings_df.groupBy(normalise(F.lower("wording")).alias("form")).agg(
        F.min("sentence_id").alias("sentence_id")
    )


def _match_known_sentences(documents: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Collect each document's catalogue matches as `hits`. Only matches and one row per document are shuffled.

    Texts and sentences are prefiltered by cue keyword: those without one cannot match, and a substring search is far
    cheaper than normalisation.
    """

    def has_cue(column: str) -> Column:
        return any_of(F.col(column).contains(cue) for cue in catalogue.cues)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lowercased_df = documents.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), F.lower(text).alias("text")
    )
    sentences = F.split(
        F.when(has_cue("text"), F.col("text")).otherwise(""), SENTENCE_END
    )
    sentences_df = lowercased_df.select(
        "doc_id", "text_hash", F.posexplode(sentences).alias("position", "sentence")
    )
    sentences_df = sentences_df.filter(has_cue("sentence") | (F.col("position") == 0))
    variants = F.posexplode(
        _sentence_variants(F.btrim("sentence", F.lit(" \t\r\n")))
    ).alias("reading", "wording")
    normalised_df = sentences_df.select(
        "doc_id", "text_hash", "position", variants
    ).withColumn("form", normalise(F.col("wording")))
    # Safe to broadcast: the catalogue is a fixed set of a few hundred sentences.
    joined_df = normalised_df.join(
        F.broadcast(_build_sentence_lookup(documents.sparkSession, catalogue)),
        "form",
        "left",
    )
    is_known = F.isnotnull("sentence_id")
    hit = F.when(is_known, F.struct("position", "sentence_id"))
    by_document = joined_df.filter(
        is_known | F.expr("position = 0 AND reading = 0")
    ).groupBy("doc_id", "text_hash")
    return by_document.agg(F.sort_array(F.collect_set(hit)).alias("hits"))


def _encode_hit_sequence(hits: Column, max_gap: int) -> Column:
    """Encode sentence IDs as `<a><b>`, inserting `|` between hits separated by over `max_gap` unmatched sentences."""

    def encode_hit(hit: Column, index: Column) -> Column:
        exceeds_max_gap = (
            hit["position"] - F.get(hits, index - 1)["position"] > max_gap + 1
        )
        return F.concat(
            F.when(exceeds_max_gap, "|<").otherwise("<"), hit["sentence_id"], F.lit(">")
        )

    return F.array_join(F.transform(hits, encode_hit), "")


def _match_rules(sequence: Column, catalogue: Catalogue) -> Column:
    """Return the matching rules in catalogue order.

    Each match consumes its sentences and any immediately preceding "all rights reserved" sentence.
    """
    rules = [
        {
            "license": name,
            "strictness": CATEGORIES.index(category),
            "pattern": f"<{'><'.join(sentences)}>",
        }
        for name, category, sentences in catalogue.rules
    ]

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining, pattern = acc["rest"], rule["pattern"]
        for consumed_pattern in (
            F.concat(F.lit(f"<{RIGHTS_RESERVED}>"), pattern),
            pattern,
        ):
            remaining = F.replace(remaining, consumed_pattern, F.lit("|"))
        updated_acc = F.struct(
            remaining.alias("rest"), F.array_append(acc["rules"], rule).alias("rules")
        )
        return F.when(F.contains(acc["rest"], pattern), updated_acc).otherwise(acc)

    initial_acc = F.struct(
        sequence.alias("rest"), F.array().cast(_RULES_SCHEMA).alias("rules")
    )
    return F.aggregate(
        F.from_json(F.lit(json.dumps(rules)), _RULES_SCHEMA), initial_acc, apply_rule
    )["rules"]


def scan_licenses(
    documents: DataFrame, catalogue: Catalogue | None = None, max_gap: int = 2
) -> DataFrame:
    """Detect the licences declared in the full `text` of each row of `documents` (doc_id, text).

    Returns `doc_id`; the strictest `license` found (the name that sorts last breaks ties); its `category`; all
    `licenses` in rule order; and the `sentence_ids` in text order. A rule allows up to `max_gap` unmatched sentences,
    such as list numbers, between consecutive matches.

    Text with no licence, including null or empty text, yields a null `license`, category `unknown` and empty
    `licenses`. Rows are deduplicated on ID and text, null IDs are preserved, and other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    catalogue = catalogue or default_catalogue()
    hits = F.col("hits")
    matched_rules = F.when(
        F.size(hits) > 0, _match_rules(_encode_hit_sequence(hits, max_gap), catalogue)
    )
    matched_df = _match_known_sentences(documents, catalogue).withColumn(
        "rules", matched_rules.otherwise(F.array().cast(_RULES_SCHEMA))
    )
    strictest = F.array_max(F.arrays_zip("rules.strictness", "rules.license"))
    return matched_df.select(
        "doc_id",
        strictest["license"].alias("license"),
        F.coalesce(
            F.get(F.lit(list(CATEGORIES)), strictest["strictness"]), F.lit("unknown")
        ).alias("category"),
        F.array_distinct("rules.license").alias("licenses"),
        F.col("hits.sentence_id").alias("sentence_ids"),
    )
