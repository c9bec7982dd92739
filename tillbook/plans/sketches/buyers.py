"""Approximate distinct buyer counts using HyperLogLog sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.periods import Period, fiscal_quarter, fiscal_year
from tillbook.operators.sales import (
    completed_lines,
    completed_orders,
    with_customer,
    with_product,
)
from tillbook.plans.dashboard.filters import FILTERS, explode_filter_combinations
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

# 2**15 registers: at most 32 KiB per sketch and a standard error of 0.6%.
HLL_LG_CONFIG_K = 15


def buyer_sketches(tables: Tables) -> DataFrame:
    """Build an HLL `sketch` of customers with a completed order for each fiscal quarter, region and segment."""
    orders = with_customer(
        completed_orders(tables.orders), tables.customers, "region", "segment"
    )
    quarter_cols = (
        fiscal_year("order_date").alias("fy"),
        fiscal_quarter("order_date").alias("fiscal_quarter"),
    )
    return orders.groupBy(*quarter_cols, "region", "segment").agg(
        F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch")
    )


def estimate_unique_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate buyers per fiscal year and dashboard filter combination. Merges sketches, as counts are not additive."""
    slices = explode_filter_combinations(sketches, *FILTERS).groupBy("fy", *FILTERS)
    return slices.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"))


def estimate_category_overlap(tables: Tables, year: int) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each pair of categories in `year`.

    This avoids a customer-level self-join: lines are aggregated to one sketch per category, and each output row
    merges two of those sketches.
    """
    lines = with_product(
        completed_lines(tables, Period.year(year)), tables.products, "category"
    )
    sketches = materialize(
        lines.groupBy("category").agg(
            F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch")
        )
    )
    positions = sketches.select(
        "category", F.row_number().over(Window.orderBy("category")).alias("position")
    )
    preceding_position = F.explode(F.sequence(F.lit(1), F.col("position") - 1))
    pairs = (
        positions.filter(F.col("position") > 1)
        .repartition(sketches.sparkSession.sparkContext.defaultParallelism, "position")
        .select(
            F.col("category").alias("category_b"), preceding_position.alias("position")
        )
        .join(positions.toDF("category_a", "position"), "position")
        .join(sketches.toDF("category_a", "sketch_a"), "category_a")
        .join(sketches.toDF("category_b", "sketch_b"), "category_b")
    )
    size_a = F.hll_sketch_estimate("sketch_a")
    size_b = F.hll_sketch_estimate("sketch_b")
    union_size = F.col("either_buyers")
    intersection_size = F.greatest(
        F.least(size_a + size_b - union_size, size_a, size_b, union_size), F.lit(0)
    )
    return pairs.withColumn(
        "either_buyers", F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
    ).select(
        "category_a",
        "category_b",
        "either_buyers",
        intersection_size.alias("shared_buyers"),
    )
