"""Exact item co-occurrence counts for baskets of any size.

Generating all pairs is quadratic in basket size, so it is limited to baskets of up to `MAX_SMALL_BASKET_SIZE`
items. Larger baskets use a prefix filter (Chaudhuri, Ganti and Kaushik, 2006). With a minimum support of n, each
item's n - 1 largest baskets can be excluded from candidate generation: every frequent pair still co-occurs in some
other basket, and only those candidates are then looked up in the excluded baskets. A bulk order of the whole
catalogue therefore generates no candidate pairs, but still counts fully towards support.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import union_by_name, top_n_per_group
from tillbook.operators.joins import join_dimension
from tillbook.sources.scratch import materialize, delete_materialized

MAX_SMALL_BASKET_SIZE = 512


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets of distinct items. Items are paired only when their `scope` columns match.

    `small` has one row per `basket` with its sorted `items`. `large` has one row per `basket` and `item`, with an
    upper bound on the basket's `size`, or is None if there are no large baskets.
    """

    small: DataFrame
    large: DataFrame | None
    scope: tuple[str, ...]
    limit: int

    @classmethod
    def gather(
        cls,
        basket_items: DataFrame,
        only: DataFrame | None = None,
        scope: tuple[str, ...] = (),
        limit: int = MAX_SMALL_BASKET_SIZE,
        all_small: bool = False,
    ) -> "Baskets":
        """Group (`basket`, `item`) rows, which may contain duplicates, optionally restricted to the baskets in `only`.

        Unless `all_small` is set, basket sizes are checked before any basket is collected into an array.
        """

        def filter_baskets(df: DataFrame) -> DataFrame:
            return df if only is None else df.join(only, "basket", "left_semi")

        basket_key = [*scope, "basket"]
        large = None
        if not all_small:
            oversized = materialize(
                basket_items.groupBy(basket_key)
                .agg(F.count("*").alias("size"))
                .filter(F.col("size") > limit)
            )
            if not oversized.isEmpty():
                large = materialize(
                    filter_baskets(
                        join_dimension(
                            basket_items, oversized, ["basket", *scope]
                        ).distinct()
                    )
                )
                basket_items = join_dimension(
                    basket_items, oversized, ["basket", *scope], "left"
                ).filter(F.col("size").isNull())
        small = basket_items.groupBy(basket_key).agg(
            F.sort_array(F.collect_set("item")).alias("items")
        )
        return cls(materialize(filter_baskets(small)), large, scope, limit)

    def members(self) -> DataFrame:
        """Return one row per `basket` and `item`."""
        exploded = self.small.select(
            *self.scope, "basket", F.explode("items").alias("item")
        )
        return (
            exploded
            if self.large is None
            else exploded.unionByName(self.large.drop("size"))
        )

    def count(self) -> int:
        large_count = (
            0
            if self.large is None
            else self.large.select(*self.scope, "basket").distinct().count()
        )
        return self.small.count() + large_count

    def item_counts(self) -> DataFrame:
        """Count the `baskets` that contain each `item`."""
        return (
            self.members()
            .groupBy(*self.scope, "item")
            .agg(F.count("*").alias("baskets"))
        )

    def pair_counts(self, min_baskets: int) -> DataFrame:
        """Return item pairs `a < b` that co-occur in at least `min_baskets` baskets, with the exact `baskets` count."""
        return _count_frequent_pairs(
            self.meetings(min_baskets), self.scope, min_baskets
        )

    def meetings(self, min_baskets: int) -> DataFrame:
        """Return co-occurrences of items `a < b` per `basket`, complete for pairs in at least `min_baskets` baskets."""
        exploded = self.small.select(
            *self.scope, "basket", "items", F.posexplode("items").alias("position", "a")
        )
        later_items = F.slice("items", F.col("position") + 2, F.size("items"))
        small_basket_pairs = exploded.select(
            *self.scope, "basket", "a", F.explode(later_items).alias("b")
        )
        if self.large is None:
            return small_basket_pairs

        item_key = [*self.scope, "item"]
        basket_item_key = [*self.scope, "basket", "item"]
        largest = top_n_per_group(
            self.large, item_key, [F.desc("size"), "basket"], min_baskets - 1, "rank"
        )
        excluded = materialize(largest.select(basket_item_key))
        remaining = materialize(self.large.join(excluded, basket_item_key, "left_anti"))
        direct_pairs = small_basket_pairs.unionByName(self._meetings_by_tile(remaining))
        large_basket_items = materialize(self.large.select(item_key).distinct())
        candidates = direct_pairs.drop("basket")
        for side in "ab":
            candidates = join_dimension(
                candidates,
                large_basket_items.withColumnRenamed("item", side),
                [side, *self.scope],
            )
        candidates = materialize(candidates.distinct())

        def find_excluded_pairs(
            excluded_side: str, other_side: str, basket_items: DataFrame
        ) -> DataFrame:
            baskets = candidates.join(
                excluded.withColumnRenamed("item", excluded_side),
                [*self.scope, excluded_side],
            )
            return baskets.join(
                basket_items.withColumnRenamed("item", other_side),
                [*self.scope, "basket", other_side],
                "left_semi",
            )

        return union_by_name(
            [
                direct_pairs,
                find_excluded_pairs("a", "b", self.large),
                find_excluded_pairs("b", "a", remaining),
            ]
        )

    def _meetings_by_tile(self, df: DataFrame) -> DataFrame:
        """Self-join each basket in chunks of about `limit` items, with a separate join key for each pair of chunks."""
        num_chunks = F.ceil(F.col("size") / self.limit)
        item_chunk = F.pmod(F.xxhash64("item"), num_chunks)
        all_chunks = F.explode(F.sequence(F.lit(0), num_chunks - 1))
        key = [*self.scope, "basket"]
        left = df.select(
            *key,
            F.col("item").alias("a"),
            item_chunk.alias("part_a"),
            all_chunks.alias("part_b")
        )
        right = df.select(
            *key,
            F.col("item").alias("b"),
            all_chunks.alias("part_a"),
            item_chunk.alias("part_b")
        )
        return (
            left.join(right, [*key, "part_a", "part_b"])
            .filter(F.col("a") < F.col("b"))
            .select(*key, "a", "b")
        )


def _count_frequent_pairs(
    pairs: DataFrame, scope: tuple[str, ...], min_baskets: int
) -> DataFrame:
    return (
        pairs.groupBy(*scope, "a", "b")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def frequent_itemsets(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return all itemsets of two or more sorted `items` found in at least `min_baskets` baskets, with support counts.

    Itemsets grow by one item per iteration. Each basket is projected onto each frequent prefix, keeping only items
    that extend it to a frequent itemset; frequent pairs within those projections form the next level. Unlike
    FP-growth, this holds neither the list of frequent items nor one item's baskets in a single process.
    """
    levels = []
    while True:
        pair_key = [*baskets.scope, "a", "b"]
        prefix = F.concat(*baskets.scope, F.array("a"))
        pairs = baskets.meetings(min_baskets)
        frequent_pairs = materialize(
            _count_frequent_pairs(pairs, baskets.scope, min_baskets)
        )
        levels.append(
            frequent_pairs.select(
                F.array_append(prefix, F.col("b")).alias("items"), "baskets"
            )
        )
        if (
            frequent_pairs.groupBy(*baskets.scope, "a")
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        ):
            return union_by_name(levels)
        projected = pairs.join(frequent_pairs, pair_key, "left_semi").select(
            prefix.alias("prefix"), "basket", F.col("b").alias("item")
        )
        previous = baskets
        baskets = Baskets.gather(
            projected,
            scope=("prefix",),
            limit=previous.limit,
            all_small=previous.large is None,
        )
        if len(levels) > 1:
            delete_materialized(
                *(df for df in (previous.small, previous.large) if df is not None)
            )
