"""Identify the slices of the business that drive a change in revenue.

The result is a decision list. Revenue is aggregated into cells by region, segment and product. Each step greedily
selects and removes the slice whose change deviates most, in absolute terms, from its expected share of the change
in the remaining cells. A large slice that only grew at the overall rate is therefore not selected. Expected shares
are proportional to volume (absolute revenue summed over both years), which also handles new or discontinued products.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillbook.functions.money import line_sum, percent, total, zero_if_null
from tillbook.functions.periods import Period
from tillbook.operators.sales import customer_lines
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

DIMENSIONS = ("region", "segment", "category", "product_id")
_REVENUE_COLUMNS = ("revenue_prior", "revenue_current")
_SLICE_GROUPING_SETS = [
    customer_dims + product_dims
    for customer_dims in ([], ["region"], ["segment"], ["region", "segment"])
    for product_dims in ([], ["category"], ["category", "product_id"])
    if customer_dims + product_dims
]

# Initially, only products with at least this share of total volume are evaluated individually.
_INITIAL_MIN_PRODUCT_SHARE = 3e-4


def aggregate_revenue(tables: Tables, year: int) -> DataFrame:
    """Aggregate completed-order revenue for `year` and the prior year by region, segment and known product."""
    lines = customer_lines(
        tables, Period.year(year, with_prior=True), "region", "segment"
    )
    is_current_year = Period.year(year).holds("order_date")
    cells = lines.groupBy("region", "segment", "product_id").agg(
        zero_if_null(line_sum(where=~is_current_year)).alias("revenue_prior"),
        zero_if_null(line_sum(where=is_current_year)).alias("revenue_current"),
    )
    return cells.join(tables.products.select("product_id", "category"), "product_id")


def _pool_small_products(cells: DataFrame, min_volume: float) -> DataFrame:
    """Roll up products below `min_volume` to category level, with a null product id."""
    product_id = F.when(F.col("product_volume") >= min_volume, F.col("product_id"))
    pooled = cells.withColumn("product_id", product_id).groupBy(*DIMENSIONS)
    pooled = pooled.agg(
        *[F.sum(name).alias(name) for name in (*_REVENUE_COLUMNS, "volume")]
    )
    return materialize(
        pooled.withColumn("change", F.col("revenue_current") - F.col("revenue_prior"))
    )


def _find_best_slice(
    cells: DataFrame, total_change: float, total_volume: float
) -> Row | None:
    """Return the slice with the highest `gain` (absolute deviation / total volume). Ties go to fewer dimensions."""
    slices = cells.groupingSets(_SLICE_GROUPING_SETS, *DIMENSIONS).agg(
        F.sum("change").alias("change"),
        F.sum("volume").alias("volume"),
        F.grouping("product_id").alias("any_product"),
    )
    expected_change = F.col("volume") * (total_change / total_volume)
    gain = F.round(F.abs(F.col("change") - expected_change) / total_volume, 12)
    num_dimensions = sum(F.col(name).isNotNull().cast("int") for name in DIMENSIONS)
    candidates = slices.withColumn("gain", gain).filter(
        "gain > 0 AND (any_product = 1 OR product_id IS NOT NULL)"
    )
    return candidates.orderBy(
        F.desc("gain"), num_dimensions, "volume", *DIMENSIONS
    ).first()


def _matches_slice(slice_row: Row) -> Column:
    return reduce(
        operator.and_,
        [
            F.col(name).eqNullSafe(slice_row[name])
            for name in DIMENSIONS
            if slice_row[name] is not None
        ],
    )


def _first_matching_slice(slices: list[Row]) -> Column:
    """Return the 1-based index of the first slice that matches a cell, or `len(slices) + 1` if none does."""
    return F.coalesce(
        *[F.when(_matches_slice(row), step) for step, row in enumerate(slices, 1)],
        F.lit(len(slices) + 1),
    )


def _choose_slices(cells: DataFrame, max_slices: int) -> tuple[list[Row], DataFrame]:
    """Return the best slices in selection order, and the cells at a granularity fine enough to distinguish them.

    A slice with volume share s has a gain of at most 2s. The search can therefore run with small products pooled,
    and lowers the pooling threshold only when a pooled product could outscore the best slice found.
    """
    change, volume = cells.agg(
        total(F.col("revenue_current") - F.col("revenue_prior")), total("volume")
    ).first()
    min_volume = float(volume) * _INITIAL_MIN_PRODUCT_SHARE
    pooled = _pool_small_products(cells, min_volume)
    slices = []
    while len(slices) < max_slices and volume > 0:
        best = _find_best_slice(
            pooled.filter(_first_matching_slice(slices) > len(slices)),
            float(change),
            float(volume),
        )
        min_candidate_volume = float(volume) * best.gain / 2 if best else 0.0
        if min_candidate_volume < min_volume:
            min_volume = min_candidate_volume / 4
            pooled = _pool_small_products(cells, min_volume)
        elif best is None:
            break
        else:
            slices.append(best)
            change = change - best.change
            volume = volume - best.volume
    return slices, pooled


def explain_change(cells: DataFrame, max_slices: int = 5) -> DataFrame:
    """Return up to `max_slices` slices of the `aggregate_revenue` output in selection order, plus a remainder row.

    A null dimension matches any value. Each row excludes cells covered by earlier rows, so the changes sum to the
    total. `excess_change` is a row's change minus the change expected at the overall growth rate.
    """
    cells = cells.withColumn(
        "volume", F.abs("revenue_prior") + F.abs("revenue_current")
    )
    product_volume = (
        F.sum("volume").over(Window.partitionBy("product_id")).cast("double")
    )
    slices, pooled = _choose_slices(
        materialize(cells.withColumn("product_volume", product_volume)), max_slices
    )

    def get_dimension_value(name: str) -> Column:
        values = F.lit([*(row[name] for row in slices), None])
        return values[F.col("step") - 1].cast(cells.schema[name].dataType).alias(name)

    steps = pooled.groupBy(_first_matching_slice(slices).alias("step"))
    steps = steps.agg(
        *[F.sum(name).alias(name) for name in (*_REVENUE_COLUMNS, "change")]
    )
    overall_change, overall_prior = (
        F.sum(name).over(Window.partitionBy()) for name in ("change", "revenue_prior")
    )
    expected_change = (
        F.col("revenue_prior") * percent(overall_change, overall_prior) / 100
    )
    return steps.select(
        "step",
        *map(get_dimension_value, DIMENSIONS),
        *_REVENUE_COLUMNS,
        "change",
        percent("change", "revenue_prior").alias("growth_pct"),
        percent("change", overall_change).alias("share_of_change_pct"),
        (F.col("change") - expected_change).alias("excess_change"),
    ).orderBy("step")
