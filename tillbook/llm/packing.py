"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are ranked by length and assigned round-robin to pools of bounded size, so every pool has the corpus's length
distribution. Each pool is optimised with an island-model grouping genetic algorithm. Between epochs, a shuffle
migrates every island's best packing to the next island in its ring.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.grouping_search import PackingProblem
from tillbook.llm.rows import materialize_with_row_ids, unwrap_rows
from tillbook.llm.tasks import ship_package
from tillbook.operators.running import assign_ids
from tillbook.sources.scratch import materialize

ISLAND_SCHEMA = "pool long, island int, lengths array<int>, packings array<array<int>>, bins long, evenness long"
_ISLAND_ARROW_SCHEMA = pa.schema(
    {
        "pool": pa.int64(),
        "island": pa.int32(),
        "lengths": pa.list_(pa.int32()),
        "packings": pa.list_(pa.list_(pa.int32())),
        "bins": pa.int64(),
        "evenness": pa.int64(),
    }
)


@dataclass(frozen=True)
class IslandSearchConfig:
    """Genetic search parameters. Splitting the corpus into pools wastes about half a sequence per `pool_size` pieces."""

    pool_size: int = 4096
    islands: int = 3
    population: int = 6
    epochs: int = 3
    births_per_epoch: int = 20
    seed: int = 0

    def __post_init__(self):
        if min(self.pool_size, self.islands, self.population, self.epochs) < 1:
            raise ValueError(
                "pool_size, islands, population and epochs must be positive"
            )


def run_island(
    island_rows: pa.Table, capacity: int, search: IslandSearchConfig, epoch: int
) -> pa.Table:
    """Evolve an island's packings and migrants for one epoch. Return its population, and its elite for the next island."""
    pool = island_rows["pool"][0].as_py()
    island = island_rows["island"][0].as_py()
    problem = PackingProblem(
        island_rows["lengths"][0].values.to_numpy().astype(np.int64), capacity
    )
    packings = [
        packing.values.to_numpy().astype(np.int64)
        for row in island_rows["packings"]
        for packing in row
    ]
    rng = np.random.default_rng([search.seed, pool, island, epoch])
    # Sort so that task retries are deterministic, regardless of row order after the shuffle.
    population = problem.evolve(
        sorted(packings, key=bytes), search.population, search.births_per_epoch, rng
    )
    num_bins, evenness = problem.cost(population[0])
    common_fields = {
        "pool": pool,
        "lengths": problem.lengths,
        "bins": num_bins,
        "evenness": evenness,
    }
    population_row = {"island": island, "packings": population}
    migrant_row = {"island": (island + 1) % search.islands, "packings": population[:1]}
    return pa.Table.from_pylist(
        [common_fields | population_row, common_fields | migrant_row],
        _ISLAND_ARROW_SCHEMA,
    )


def _run_epoch(
    islands: DataFrame, capacity: int, search: IslandSearchConfig, epoch: int
) -> DataFrame:
    # Islands are small but compute-heavy, so adaptive query execution must not coalesce their partitions.
    num_partitions = int(islands.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = islands.repartition(num_partitions, "pool", "island").groupBy(
        "pool", "island"
    )
    return grouped.applyInArrow(
        lambda island_rows: run_island(island_rows, capacity, search, epoch),
        ISLAND_SCHEMA,
    )


def _find_best_packings(
    pools: DataFrame, capacity: int, search: IslandSearchConfig
) -> DataFrame:
    """Return the best `packing` across all islands for each pool."""
    ship_package(pools.sparkSession)
    islands = pools.select(
        "pool",
        F.explode(F.lit(list(range(search.islands)))).alias("island"),
        F.col("items.length").alias("lengths"),
        F.array().cast("array<array<int>>").alias("packings"),
    )
    for epoch in range(search.epochs):
        islands = _run_epoch(islands, capacity, search, epoch)
    elite = F.struct("bins", "evenness", F.col("packings")[0].alias("packing"))
    return islands.groupBy("pool").agg(F.min(elite)["packing"].alias("packing"))


def pack(
    pieces: DataFrame, capacity: int, search: IslandSearchConfig = IslandSearchConfig()
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` for its `length` tokens, placing pieces contiguously from 0.

    The result is deterministic, and every pool is packed at least as well as by best-fit decreasing. Duplicate rows
    count as separate pieces, a null length counts as 0, and a length below 0 or above `capacity` raises `ValueError`.
    Existing `sequence_id` and `offset` columns are overwritten, and empty input returns an empty result.
    """
    rows = materialize_with_row_ids(
        pieces, length=F.coalesce(F.col("length").cast("int"), F.lit(0))
    )
    num_pieces, num_invalid = rows.agg(
        F.count("*"), F.count_if(~F.col("length").between(0, capacity))
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces have a length below 0 or above the capacity of {capacity}"
        )

    ranked = assign_ids(
        rows.drop("row"), "rank", [F.desc("length"), "content", "row_id"], first=0
    )
    by_pool = ranked.groupBy(
        (F.col("rank") % max(1, -(-num_pieces // search.pool_size))).alias("pool")
    )
    pools = materialize(
        by_pool.agg(
            F.sort_array(F.collect_list(F.struct("rank", "length", "row_id"))).alias(
                "items"
            )
        )
    )

    packed = pools.join(_find_best_packings(pools, capacity, search), "pool")
    assignments = packed.select(
        "pool", F.inline(F.arrays_zip("items", "packing"))
    ).select(
        "items.*",
        (F.col("pool") * search.pool_size + F.col("packing")).alias("sequence_id"),
    )
    offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("rank")
    ) - F.col("length")
    positions = materialize(
        assignments.select("row_id", "sequence_id", offset.alias("offset"))
    )
    return unwrap_rows(rows.join(positions, "row_id"), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output into one row per sequence: `length`, `ids` and source `pieces`."""
    part = F.struct(
        F.struct("offset", "length", "doc_id", "piece").alias("piece"), "ids"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(part)).alias("parts"),
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", "length", ids.alias("ids"), F.col("parts.piece").alias("pieces")
    )
