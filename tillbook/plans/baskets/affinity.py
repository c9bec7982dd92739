"""Product affinity: co-purchased pairs, frequent itemsets, connected components and centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import safe_divide
from tillbook.functions.periods import Period
from tillbook.operators.graphs import connected_components, page_rank
from tillbook.operators.itemsets import Baskets, frequent_itemsets
from tillbook.operators.joins import join_dimension
from tillbook.operators.sales import completed_orders
from tillbook.sources.tables import Tables


def order_baskets(tables: Tables, period: Period | None = None) -> Baskets:
    """Build baskets from completed orders and materialize them for reuse across analyses."""
    orders = (
        completed_orders(tables.orders_in(period)).select("order_id").toDF("basket")
    )
    basket_items = (
        tables.lines_in(period).select("order_id", "product_id").toDF("basket", "item")
    )
    return Baskets.gather(basket_items, only=orders)


def _get_pairs_with_counts(baskets: Baskets, min_baskets: int) -> DataFrame:
    counts = baskets.item_counts()
    pairs = baskets.pair_counts(min_baskets)
    return join_dimension(
        join_dimension(pairs, counts.toDF("a", "baskets_a"), "a"),
        counts.toDF("b", "baskets_b"),
        "b",
    )


def basket_pairs(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets, with confidence in both directions and lift."""
    confidence_ab = safe_divide("baskets", "baskets_a")
    return _get_pairs_with_counts(baskets, min_baskets).select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        F.col("baskets").alias("shared_baskets"),
        "baskets_a",
        "baskets_b",
        confidence_ab.alias("confidence_ab"),
        safe_divide("baskets", "baskets_b").alias("confidence_ba"),
        (confidence_ab * safe_divide(baskets.count(), "baskets_b")).alias("lift"),
    )


def frequent_baskets(baskets: Baskets, min_baskets: int = 20) -> DataFrame:
    """Return bundle candidates: all itemsets of two or more products found in at least `min_baskets` baskets."""
    return frequent_itemsets(baskets, min_baskets).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "baskets",
    )


def product_affinity_groups(
    baskets: Baskets, min_baskets: int = 3, min_overlap_pct: int = 10
) -> DataFrame:
    """Group products into connected components, each identified by its lowest product ID.

    Two products have an edge if they share at least `min_baskets` baskets and their Jaccard similarity is at least
    `min_overlap_pct` percent. This stops a very common item, such as a carrier bag, from connecting every group.
    """
    union_count = F.col("baskets_a") + F.col("baskets_b") - F.col("baskets")
    edges = _get_pairs_with_counts(baskets, min_baskets).filter(
        F.col("baskets") * 100 >= union_count * min_overlap_pct
    )
    components = connected_components(edges).toDF("product_id", "group_id")
    components_with_size = join_dimension(
        components,
        components.groupBy("group_id").agg(F.count("*").alias("group_size")),
        "group_id",
    )
    sold_products = baskets.item_counts().select(F.col("item").alias("product_id"))
    return sold_products.join(components_with_size, "product_id", "left").select(
        "product_id",
        F.coalesce("group_id", "product_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def product_centrality(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Score products for cross-selling using PageRank on the co-purchase graph, weighted by shared basket count."""
    edges = baskets.pair_counts(min_baskets).withColumnRenamed("baskets", "weight")
    return page_rank(edges).toDF("product_id", "neighbours", "score")
