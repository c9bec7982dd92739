"""Product recommendations based on popularity and association rules.

A product's score for a customer is the share of all buyers who bought it, plus a bonus for each of the
customer's products that it is frequently bought with. The top N over the whole catalogue is computed
exactly, without scoring every customer-product pair: a top product either has a bonus, or is among the most
popular products that the customer has not purchased.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.functions.money import total
from tillbook.functions.periods import Period
from tillbook.operators.frames import union_by_name, top_n_per_group
from tillbook.operators.itemsets import Baskets
from tillbook.operators.joins import join_dimension
from tillbook.operators.running import assign_ids
from tillbook.operators.sales import completed_lines, with_product
from tillbook.parallel import run_concurrently
from tillbook.plans.baskets.affinity import order_baskets
from tillbook.sizing import limit_task_size
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

# Minimum support count, high enough that an order entered twice cannot create a rule.
_MIN_BASKETS = 3
# Minimum gain in a rule's confidence over the base rate of its consequent.
_MIN_GAIN = 0.05
# Smooth confidence by adding this many baskets that contain the antecedent but not the consequent.
_PRIOR_BASKETS = 10
# Weight of a rule's basket-level gain relative to a product's share of all buyers.
_RULE_WEIGHT = 0.5


def _mine_association_rules(baskets: Baskets) -> DataFrame:
    """Return `product_id` -> `suggested` rules with a score `bonus`, as a decimal so sums are order-independent."""
    directions = [
        F.struct(F.col(lhs).alias("product_id"), F.col(rhs).alias("suggested"))
        for lhs, rhs in ("ab", "ba")
    ]
    rules = baskets.pair_counts(_MIN_BASKETS).select(
        F.inline(F.array(directions)), "baskets"
    )
    counts = baskets.item_counts()
    rules = join_dimension(
        rules, counts.toDF("product_id", "with_product"), "product_id"
    )
    rules = join_dimension(
        rules, counts.toDF("suggested", "with_suggested"), "suggested"
    )
    confidence = F.col("baskets") / (F.col("with_product") + _PRIOR_BASKETS)
    gain = confidence - F.col("with_suggested") / max(baskets.count(), 1)
    bonus = (gain * _RULE_WEIGHT).cast(DecimalType(8, 7))
    return materialize(
        rules.filter(gain >= _MIN_GAIN).select(
            "product_id", "suggested", bonus.alias("bonus")
        )
    )


def _get_popular_candidates(
    purchased: DataFrame, buyers: DataFrame, product_ranks: DataFrame, top_n: int
) -> DataFrame:
    """Return a small candidate set per customer that includes their `top_n` most popular unpurchased products.

    Each of those is within `top_n` ranks after the start of the popularity ranking or after a purchased product, and
    within the first (products purchased + `top_n`) ranks.
    """
    ranked = join_dimension(
        join_dimension(purchased, product_ranks, "product_id"), buyers, "customer_id"
    )
    start_ranks = union_by_name(
        [
            ranked.filter(F.col("place") < F.col("products") + top_n),
            buyers.withColumn("place", F.lit(0)),
        ]
    )
    candidate_ranks = start_ranks.select(
        "customer_id",
        F.explode(F.sequence(F.col("place") + 1, F.col("place") + top_n)).alias(
            "place"
        ),
    )
    return join_dimension(candidate_ranks, product_ranks, "place").select(
        "customer_id", "product_id"
    )


def _recommend(tables: Tables, before: date, top_n: int) -> DataFrame:
    training_period = Period.until(before - timedelta(1))
    sales_tables = Tables.of(
        sales_orders=tables.orders,
        order_items=with_product(tables.lines, tables.products),
    )
    lines = completed_lines(sales_tables, training_period)

    def compute_popularity() -> tuple[DataFrame, DataFrame, DataFrame]:
        purchased = materialize(lines.select("customer_id", "product_id").distinct())
        buyers = materialize(
            purchased.groupBy("customer_id").agg(F.count("*").alias("products"))
        )
        buyer_counts = purchased.groupBy("product_id").agg(F.count("*").alias("buyers"))
        return (
            purchased,
            buyers,
            assign_ids(buyer_counts, "place", [F.desc("buyers"), "product_id"]),
        )

    (purchased, buyers, product_ranks), rules = run_concurrently(
        lines.sparkSession,
        compute_popularity,
        lambda: _mine_association_rules(order_baskets(sales_tables, training_period)),
    )
    rule_candidates = purchased.join(rules, "product_id").select(
        "customer_id", F.col("suggested").alias("product_id"), "bonus"
    )
    candidates = (
        union_by_name(
            [
                rule_candidates,
                _get_popular_candidates(purchased, buyers, product_ranks, top_n),
                purchased.withColumn("is_owned", F.lit(True)),
            ]
        )
        .groupBy("customer_id", "product_id")
        .agg(total("bonus").alias("bonus"), F.max("is_owned").alias("is_owned"))
        .filter(F.col("is_owned").isNull())
    )
    scored = join_dimension(candidates, product_ranks, "product_id").withColumn(
        "score", F.col("buyers") / max(buyers.count(), 1) + F.col("bonus")
    )
    recommendations = top_n_per_group(
        scored, ["customer_id"], [F.desc("score"), "product_id"], top_n, "rec_rank"
    )
    return recommendations.select("customer_id", "rec_rank", "product_id", "score")


def product_recommendations(tables: Tables, before: date, top_n: int = 5) -> DataFrame:
    """Recommend the `top_n` unpurchased products for each buyer, using completed orders dated before `before`."""
    with limit_task_size(tables.lines):
        return materialize(_recommend(tables, before, top_n))
