"""Approximate order value quantiles and most frequent products, each computed in a single pass."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.sales import completed_sales, with_customer
from tillbook.sources.tables import Tables

# The relative rank error of an estimated quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

# Per-task frequency sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def estimate_order_value_quantiles(
    tables: Tables, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of completed order value by year and segment, with exact order counts."""
    order_value = F.coalesce("net", F.lit(0)).cast("double")
    stats = (
        with_customer(completed_sales(tables), tables.customers, "segment")
        .select(
            F.year("order_date").alias("order_year"),
            "segment",
            order_value.alias("value"),
        )
        .groupBy("order_year", "segment")
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx(
                "value", [pct / 100 for pct in percentiles], RANK_ACCURACY
            ).alias("order_value"),
            F.lit(list(percentiles)).alias("percentile_no"),
        )
    )
    rows = stats.select(
        "order_year",
        "segment",
        "order_count",
        F.inline(F.arrays_zip("percentile_no", "order_value")),
    )
    return rows.select(
        "order_year", "segment", "percentile_no", "order_count", "order_value"
    )


def estimate_best_sellers(lines: DataFrame, share: float = 0.002) -> DataFrame:
    """Estimate line counts for every product on at least `share` of all lines, excluding any below `share / 2`.

    A frequent-items sketch with k counters has an error of at most 3.5 / k of the total line count. The sketch is
    sized to keep that below `share / 4`, and the reporting threshold is `0.75 * share`.
    """
    num_counters = math.ceil(16 / share)
    partial_sketches = lines.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(product_id, {num_counters})").alias("sketch"),
        F.count("*").alias("lines"),
    )
    # Group by a constant so that empty input yields no row, as there would be no sketch to read.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("lines").alias("total_lines"),
    )
    top_k = merged.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")),
        "total_lines",
    )
    return top_k.filter(F.col("count") >= F.col("total_lines") * share * 0.75).toDF(
        "product_id", "estimated_lines", "total_lines"
    )
