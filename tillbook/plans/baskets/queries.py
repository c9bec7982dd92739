"""Entry points for basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.baskets import affinity
from tillbook.sources.tables import load_tables


def basket_pairs(spark: SparkSession, source: str, min_baskets: int = 3) -> DataFrame:
    """Return pairs of products bought together, with confidence and lift."""
    return affinity.basket_pairs(
        affinity.order_baskets(load_tables(spark, source)), min_baskets
    )


def frequent_baskets(
    spark: SparkSession, source: str, min_baskets: int = 20
) -> DataFrame:
    """Return all frequent itemsets of two or more products."""
    return affinity.frequent_baskets(
        affinity.order_baskets(load_tables(spark, source)), min_baskets
    )


def product_affinity_groups(
    spark: SparkSession, source: str, min_baskets: int = 3, min_overlap_pct: int = 10
) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    baskets = affinity.order_baskets(load_tables(spark, source))
    return affinity.product_affinity_groups(baskets, min_baskets, min_overlap_pct)


def product_centrality(
    spark: SparkSession, source: str, min_baskets: int = 3
) -> DataFrame:
    """Return each product's PageRank centrality in the co-purchase graph."""
    return affinity.product_centrality(
        affinity.order_baskets(load_tables(spark, source)), min_baskets
    )
