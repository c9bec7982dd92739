"""Near-duplicate detection by a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Every distinct shingle set starts at the root of several independent trees. A node selects a few MinHash tokens and
routes each member to a child by its values for those tokens, so similar sets tend to share a node while dissimilar
ones are separated. Small nodes are compared exhaustively, and large nodes branch again.

Branching never splits a large cluster of near duplicates. Each step therefore first *probes* every set against one
likely match, which connects such a cluster in linear time. A node then counts as small when few of its members lie
outside its largest connected component, since only those can still add an edge. They are compared with all other
members, block by block.

Candidates are prefiltered on bitmaps, which give no false negatives, and every edge is verified on the full sets.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import shingles
from tillbook.llm.shingles import MINHASH_BYTES, NUM_MINHASHES
from tillbook.llm.tasks import map_batches, map_texts
from tillbook.operators.graphs import contract_to_stars
from tillbook.operators.joins import join_dimension
from tillbook.settings import adaptive_broadcasts_only
from tillbook.sources.scratch import (
    materialize,
    delete_materialized,
    short_lived_shuffles,
    replace_materialized,
)

# Children per node at each step; the last value repeats. Every set goes through the first step, so its fan-out is low.
# Few sets reach later steps, which can afford a fan-out high enough that edges are rarely missed.
BRANCHING_FACTORS = (3, 6)

EDGE_SCHEMA = "a long, b long"
LINKS_PER_TASK = 1_000_000
BITMAP_FILTER_WORDS = 1 << 20

# A text occupies one block slot per this many bytes, which bounds the memory used by a block.
BYTES_PER_SLOT = 1 << 15

# Join key for looking up an input row's text, even when ids are null or duplicated.
DOCUMENT_KEY_COLUMNS = ["id_key", "text_hash"]


def _get_branching_factor(step: int) -> int:
    return BRANCHING_FACTORS[min(step, len(BRANCHING_FACTORS)) - 1]


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.
    Trees are added until a pair exactly at the threshold is found with probability `recall`, even if all of its nodes
    stay large until the last step. With the defaults, the miss rate is below 1 in 500,000 when the nodes are small
    after the first step, and far lower above the threshold; `chance_to_miss` computes it for any depth. Nodes that are
    still large after `max_steps` are compared exhaustively anyway, in blocks of about `block_size`.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.9995
    block_size: int = 512
    max_steps: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError("percent must be in (0, 100] and recall in (0, 1)")
        if min(self.shingle_words, self.max_steps) < 1 or self.block_size < 4:
            raise ValueError(
                "shingle_words and max_steps must be positive and block_size at least 4"
            )

    @property
    def tokens_per_step(self) -> int:
        """The number of tokens for which a pair at the threshold collides in about one of the root's children."""
        return max(
            1,
            round(
                math.log(_get_branching_factor(1))
                / -math.log(min(self.percent, 90) / 100)
            ),
        )

    def chance_to_miss(self, num_trees: int, steps: int) -> float:
        """Return the probability that a pair at the threshold shares no node after `steps` steps.

        The result is averaged over the distribution of the number of matching MinHash values.
        """
        similarity, miss_prob = self.percent / 100, 0.0
        for num_matches in range(NUM_MINHASHES + 1):
            survival_prob = 1.0
            for step in range(steps, 0, -1):
                survival_prob = 1 - (
                    1
                    - survival_prob
                    * (num_matches / NUM_MINHASHES) ** self.tokens_per_step
                ) ** _get_branching_factor(step)
            binomial_prob = (
                math.comb(NUM_MINHASHES, num_matches)
                * similarity**num_matches
                * (1 - similarity) ** (NUM_MINHASHES - num_matches)
            )
            miss_prob += binomial_prob * (1 - survival_prob) ** num_trees
        return miss_prob

    @property
    def trees(self) -> int:
        """The minimum number of independent trees needed to reach `recall`."""
        for num_trees in range(1, 1000):
            if self.chance_to_miss(num_trees, self.max_steps) <= 1 - self.recall:
                return num_trees
        raise ValueError("this recall is out of reach at this similarity")


def _build_document_key() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id_key"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _sketch_rows(documents: DataFrame, search: ChosenPathConfig) -> DataFrame:
    sketch = map_texts(
        F.col("text"),
        partial(shingles.sketch, search.shingle_words),
        shingles.SKETCH_SCHEMA,
    )
    num_slots = F.least(
        F.ceil(F.octet_length("text") / BYTES_PER_SLOT), F.lit(search.block_size // 4)
    ).cast("int")
    rows = documents.select(
        "doc_id",
        *_build_document_key(),
        num_slots.alias("places"),
        sketch.alias("sketch"),
    )
    return rows.select("doc_id", *DOCUMENT_KEY_COLUMNS, "places", "sketch.*")


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set. Exact duplicates, however many, are combined before the shuffle."""
    by_set = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "minhashes", "bitmap"
    )
    sets = by_set.agg(
        F.min("doc_id").alias("doc_id"),
        F.min(F.struct("places", *DOCUMENT_KEY_COLUMNS)).alias("shortest"),
    )
    return sets.select(
        F.monotonically_increasing_id().alias("set_id"), "*", "shortest.*"
    ).drop("shortest")


def _branch(members: DataFrame, search: ChosenPathConfig, step: int) -> DataFrame:
    """Route each member to several child nodes. The path hash selects the next token, whose value extends the path."""
    children = members.withColumn(
        "child", F.explode(F.lit(list(range(_get_branching_factor(step)))))
    )
    children = children.withColumn(
        "node", F.xxhash64("node", "child", F.lit(search.seed))
    )
    token = F.expr(
        f"substring(minhashes, int(pmod(node, {NUM_MINHASHES})) * {MINHASH_BYTES} + 1, {MINHASH_BYTES})"
    )
    for _ in range(search.tokens_per_step):
        children = children.withColumn("node", F.xxhash64("node", token))
    return children.select("node", "set_id", "places")


def _block_count(num_slots: Column, search: ChosenPathConfig) -> Column:
    return F.ceil(num_slots / search.block_size).cast("int")


def _assign_block(blocks: str) -> Column:
    return F.pmod(F.hash("set_id", "node"), blocks)


def _all_block_ids(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def _filter_shared_nodes(members: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Drop singleton nodes, and add each remaining node's number of `blocks` and its `pivot`, a random member."""
    nodes = members.groupBy("node").agg(
        F.count("*").alias("size"),
        _block_count(F.sum("places"), search).alias("blocks"),
        F.min(F.xxhash64("set_id")).alias("pivot"),
    )
    return join_dimension(members, nodes.filter("size > 1").drop("size"), "node")


def _collect_groups(
    members: DataFrame, details: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per bounded-size `group`, listing its members with their `details`."""
    member = F.struct(*details.columns, *extra_columns)
    return (
        join_dimension(members, details, "set_id")
        .groupBy("group")
        .agg(F.collect_list(member).alias("members"))
    )


def _probe_candidates(
    members: DataFrame, sets: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Return the sets that may still gain an edge, each with one candidate `partner` if any was found.

    A node's pivot is replicated to all of its blocks and is the preferred partner, so a cluster forms a star rather
    than a clique.
    """
    is_pivot = F.xxhash64("set_id") == F.col("pivot")
    blocks = F.when(is_pivot, _all_block_ids("blocks")).otherwise(
        F.array(_assign_block("blocks"))
    )
    assignments = members.withColumn("block", F.explode(blocks)).select(
        F.xxhash64("node", "block").alias("group"),
        "set_id",
        (F.col("blocks") > 1).alias("crowded"),
    )
    details = sets.select(
        "set_id", "label", "n_shingles", "bitmap", F.xxhash64("set_id").alias("rank")
    )
    find_partners = partial(shingles.first_partners, search.percent)
    candidates = map_batches(
        _collect_groups(assignments, details, "crowded"),
        find_partners,
        "set_id long, partner long",
    )
    rank = F.when(F.isnotnull("partner"), F.xxhash64("partner"))
    return candidates.groupBy("set_id").agg(F.min_by("partner", rank).alias("partner"))


def _filter_unresolved_nodes(
    members: DataFrame, sets: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Keep members of nodes with multiple labels, adding the block count for those outside the node's `main` label."""
    labelled = join_dimension(
        members.select("node", "set_id", "places"),
        sets.select("set_id", "label"),
        "set_id",
    )
    by_label = labelled.groupBy("node", "label").agg(F.sum("places").alias("places"))
    nodes = by_label.groupBy("node").agg(
        F.max(F.struct("places", "label"))["label"].alias("main"),
        _block_count(F.sum("places"), search).alias("blocks"),
        _block_count(F.sum("places") - F.max("places"), search).alias(
            "outsider_blocks"
        ),
    )
    return join_dimension(labelled, nodes.filter("outsider_blocks > 0"), "node")


def _find_candidate_groups(
    members: DataFrame, sets: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Return lists of candidate `set_ids` from an exhaustive bitmap comparison within each node.

    Each block of members outside the `main` label is compared with every block of the node.
    """
    member_tiles = F.transform(
        _all_block_ids("outsider_blocks"),
        lambda row: F.xxhash64("node", row, _assign_block("blocks")),
    )
    outsider_tiles = F.transform(
        _all_block_ids("blocks"),
        lambda col: F.xxhash64("node", _assign_block("outsider_blocks"), col),
    )
    tiles = F.when(F.col("label") == F.col("main"), member_tiles).otherwise(
        F.array_union(member_tiles, outsider_tiles)
    )
    assignments = members.select(F.explode(tiles).alias("group"), "set_id")
    groups = _collect_groups(
        assignments, sets.select("set_id", "label", "n_shingles", "bitmap")
    )
    return map_batches(
        groups, partial(shingles.suspect_groups, search.percent), "set_ids array<long>"
    )


def _confirm(
    suspects: DataFrame, sets: DataFrame, texts: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Verify each list of candidate `set_ids` on the full shingle sets and return the edges between labels."""
    assignments = suspects.distinct().select(
        F.xxhash64("set_ids").alias("group"), F.explode("set_ids").alias("set_id")
    )
    groups = _collect_groups(
        assignments, texts.join(sets.select("set_id", "label"), "set_id")
    )
    verify = partial(shingles.confirmed_links, search.shingle_words, search.percent)
    return map_batches(groups, verify, EDGE_SCHEMA)


def _join_texts(sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Look up each set's text. A fixed-size bitmap with one bit per needed text drops most others before the shuffle."""
    word_index = F.pmod(F.shiftright("text_hash", 6), F.lit(BITMAP_FILTER_WORDS)).alias(
        "word"
    )
    bit_mask = F.expr("shiftleft(1L, int(text_hash & 63))")
    bitmap_filter = F.broadcast(
        sets.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    )
    rows = (
        documents.select(*_build_document_key(), "text")
        .select("*", word_index)
        .join(bitmap_filter, "word")
    )
    matched = join_dimension(
        rows.filter(bit_mask.bitwiseAND(F.col("bits")) != 0),
        sets.select(*DOCUMENT_KEY_COLUMNS, "set_id"),
        DOCUMENT_KEY_COLUMNS,
    )
    return matched.select("set_id", "text").dropDuplicates(["set_id"])


def _relabel(sets: DataFrame, stars: DataFrame) -> DataFrame:
    """Label each set with its current component. `stars` links a component's lowest set `a` to every other set `b`."""
    joined = sets.join(stars.select(F.col("b").alias("set_id"), "a"), "set_id", "left")
    return joined.withColumn("label", F.coalesce("a", "set_id")).drop("a")


def _merge_components(stars: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge new edges into the components. Each task contracts its own partition first to reduce global passes."""
    edges = materialize(edges)
    if num_new_edges := edges.count():
        partitioned = stars.union(edges).repartition(
            math.ceil((stars.count() + num_new_edges) / LINKS_PER_TASK)
        )
        merged = contract_to_stars(
            map_batches(partitioned, shingles.contracted_links, EDGE_SCHEMA)
        )
        delete_materialized(stars)
        stars = merged
    delete_materialized(edges)
    return stars


def _cluster_sets(
    sets: DataFrame, documents: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Traverse all trees together, one level per pass, and return the connected components as star graphs."""
    stars = materialize(sets.selectExpr("set_id AS a", "set_id AS b").limit(0))
    texts = None
    sets = sets.drop("digest", "doc_id").withColumn("label", F.col("set_id"))
    members = sets.withColumn("node", F.explode(F.lit(list(range(search.trees)))))
    for step in range(1, search.max_steps + 1):
        members = materialize(
            _filter_shared_nodes(_branch(members, search, step), search)
        )
        probed = materialize(
            sets.join(_probe_candidates(members, sets, search), "set_id")
        )
        if texts is None:
            texts = materialize(_join_texts(probed, documents))
        pairs = probed.filter("partner IS NOT NULL").select(
            F.sort_array(F.array("set_id", "partner")).alias("set_ids")
        )
        stars = _merge_components(stars, _confirm(pairs, probed, texts, search))

        sets = replace_materialized(probed, _relabel(probed.drop("partner"), stars))
        members = replace_materialized(
            members, _filter_unresolved_nodes(members, sets, search)
        )
        # Comparing a node replicates its members `outsider_blocks` times; branching replicates them once per child.
        is_leaf = (F.col("outsider_blocks") < _get_branching_factor(step + 1)) | F.lit(
            step == search.max_steps
        )
        stars = _merge_components(
            stars,
            _confirm(
                _find_candidate_groups(members.filter(is_leaf), sets, search),
                sets,
                texts,
                search,
            ),
        )

        non_leaf_members = members.filter(~is_leaf).select("node", "set_id")
        if non_leaf_members.isEmpty():
            break
        members = non_leaf_members.join(sets, "set_id")
    delete_materialized(texts)
    return stars


def _assign_components(documents: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Return the document key, id, shingle count and `component_id` of each input row."""
    documents = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    with short_lived_shuffles(documents.sparkSession), adaptive_broadcasts_only(
        documents.sparkSession
    ):
        sketches = materialize(_sketch_rows(documents, search))
        sets = materialize(_deduplicate_sets(sketches))
        labelled = _relabel(
            sets.select("set_id", "digest", "doc_id"),
            _cluster_sets(sets, documents, search),
        )
        component_ids = labelled.groupBy("label").agg(
            F.min("doc_id").alias("component_id")
        )
        by_digest = join_dimension(labelled, component_ids, "label").select(
            F.hex("digest").alias("digest"), "component_id"
        )
        keyed = sketches.select(
            *DOCUMENT_KEY_COLUMNS,
            "doc_id",
            "n_shingles",
            F.hex("digest").alias("digest"),
        )
        assignments = join_dimension(keyed, by_digest, "digest", "left").drop("digest")
        components = materialize(
            assignments.withColumn("component_id", F.coalesce("component_id", "doc_id"))
        )
    delete_materialized(sketches, sets)
    return components


def find_near_duplicates(
    documents: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row of `documents` (doc_id, text).

    Words are split on ASCII whitespace, and only A-Z are lower-cased. `component_id` is the lowest id in the connected
    component, and the document with that id is marked `kept`. A null text or one without words matches nothing. Rows
    are clustered by text only: duplicate rows get identical results, and a row with a null id joins its text's
    component and is kept only if no row there has an id. Other columns are ignored, and empty input returns an empty
    result.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return _assign_components(documents, search).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    documents: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns, deduplicated on id and text."""
    representatives = _assign_components(documents, search).filter(
        "doc_id <=> component_id"
    )
    join_keys = [*DOCUMENT_KEY_COLUMNS, "has_id"]
    has_id = F.isnotnull("doc_id").alias("has_id")
    rows = documents.select(*_build_document_key(), has_id, F.struct("*").alias("row"))
    deduplicated = rows.groupBy(join_keys).agg(
        F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    )
    return deduplicated.join(
        representatives.select(*DOCUMENT_KEY_COLUMNS, has_id).hint("merge"),
        join_keys,
        "left_semi",
    ).select("row.*")
