"""Connected components and PageRank for undirected graphs given as one row per edge `a < b`.

Both checkpoint their state to shared storage, which truncates lineage and limits recomputation on executor loss to one pass.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import join_dimension
from tillbook.sources.scratch import (
    materialize,
    delete_materialized,
    replace_materialized,
)

EDGES_PER_SHARD = 100_000
ITERATIONS_PER_PASS = 6


def _symmetrize_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(F.inline(F.array(directions)), *extra_columns)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher-id neighbours to the minimum id among the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("b").alias("a")).agg(
        F.min(edges.a).alias("lowest")
    )
    return join_dimension(edges, min_neighbours, "a", "left").select(
        F.least("lowest", "a").alias("a"), "b"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower-id neighbours to the minimum id among them."""
    min_neighbours = edges.groupBy("b").agg(F.min("a").alias("lowest"))
    dst = F.when(F.col("a") == F.col("lowest"), F.col("b")).otherwise(F.col("a"))
    return (
        join_dimension(edges, min_neighbours, "b")
        .select(F.col("lowest").alias("a"), dst.alias("b"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return nodes.filter(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Return materialized edges from the minimum node `a` of each connected component to each of its other nodes `b`.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). Neither step increases the number of
    edges, and a chain of n nodes takes about log n passes rather than n.
    """
    edges = materialize(edges.select("a", "b"))
    while not _is_star_forest(edges):
        edges = replace_materialized(edges, _small_star(_large_star(edges)))
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` with its `component`, identified by the component's minimum node id."""
    return (
        _symmetrize_edges(contract_to_stars(edges))
        .select("node", F.least("node", "neighbour").alias("component"))
        .distinct()
    )


def _build_sharded_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build directed links with their transition probability (`share`), sharding the links of high-degree nodes.

    Every node also gets a self-loop, which carries its state to the next iteration without a second join.
    """
    outgoing = join_dimension(_symmetrize_edges(edges, "weight"), nodes, "node").select(
        "node",
        F.pmod(F.xxhash64("neighbour"), "shards").alias("shard"),
        "neighbour",
        (F.col("weight") / F.col("strength")).alias("share"),
    )
    self_loops = nodes.select(
        "node",
        F.lit(0).alias("shard"),
        F.col("node").alias("neighbour"),
        "shards",
        "strength",
        "degree",
    )
    return materialize(union_by_name([outgoing, self_loops]))


def _run_page_rank_iteration(
    state: DataFrame, links: DataFrame, teleport: float, damping: float
) -> DataFrame:
    """Propagate scores along the links to compute each node's `target`, then extrapolate by the Chebyshev `momentum`.

    The momentum is a state column rather than a literal, so that every pass reuses the same generated code.
    """
    sources = state.selectExpr(
        "node",
        "explode(sequence(0, shards - 1)) AS shard",
        "score",
        "previous",
        "momentum",
    )
    state_columns = ("score", "previous", "momentum", "shards", "strength", "degree")
    contributions = links.join(sources, ["node", "shard"]).groupBy(
        F.col("neighbour").alias("node")
    )
    contributions = contributions.agg(
        F.expr(f"sum(share * score) * {damping!r}D + {teleport!r}D AS target"),
        *[
            F.expr(f"sum(if(share IS NULL, {name}, NULL)) AS {name}")
            for name in state_columns
        ],
    )
    return contributions.withColumns(
        {
            "residual": F.expr("target - score"),
            "score": F.expr(
                "coalesce(previous + (target - previous) * momentum, target)"
            ),
            "previous": F.col("score"),
            "momentum": F.expr(f"1 / (1 - {damping**2!r}D * momentum / 4)"),
        }
    )


def _relative_error_bound(
    state: DataFrame, teleport: float, damping: float, total_strength: float
) -> float:
    """Return an upper bound on the relative error of `target` at any node.

    A residual proportional to `teleport` causes an error proportional to the exact scores, and one proportional to
    node strength causes an error proportional to strength. A linear combination of the two bounds the actual residual.
    """
    weight = F.col("strength") / total_strength
    residual_ratio, weight_ratio = state.agg(
        F.max(F.abs("residual") / (weight * (1 - damping) + teleport)),
        F.max(weight / F.greatest("target", F.lit(teleport))),
    ).first()
    return (
        residual_ratio * (1 + weight_ratio) / (1 - residual_ratio * weight_ratio)
        if residual_ratio * weight_ratio < 1
        else math.inf
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute the `degree` and weighted PageRank `score` of each `node` in `edges`, within relative error `tolerance`.

    An undirected graph has real eigenvalues, so Chebyshev acceleration applies. At the default damping it needs
    less than a third of the iterations that plain power iteration may take.
    """
    if not 0 <= damping < 1 or tolerance < 1e-9:
        raise ValueError("damping must be in [0, 1) and tolerance at least 1e-9")
    edges = materialize(edges.select("a", "b", "weight"))
    edges_by_node = _symmetrize_edges(edges, "weight").groupBy("node")
    nodes = edges_by_node.agg(
        F.count("*").alias("degree"), F.sum("weight").alias("strength")
    )
    nodes = materialize(
        nodes.withColumn("shards", F.ceil(F.col("degree") / edges_per_shard))
    )
    node_count, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    if not node_count:
        return nodes.select("node", "degree", F.lit(0.0).alias("score"))

    links = _build_sharded_links(edges, nodes)
    teleport = (1 - damping) / node_count
    initial_score = F.col("strength") * (damping / total_strength) + teleport
    state = nodes.withColumns(
        {
            "score": initial_score,
            "previous": F.lit(None).cast("double"),
            "momentum": F.lit(2.0),
        }
    )
    checkpoint = nodes
    while True:
        for _ in range(ITERATIONS_PER_PASS):
            state = _run_page_rank_iteration(state, links, teleport, damping)
        state = checkpoint = replace_materialized(checkpoint, state)
        if _relative_error_bound(state, teleport, damping, total_strength) <= tolerance:
            delete_materialized(edges, links)
            return state.select("node", "degree", F.col("target").alias("score"))
