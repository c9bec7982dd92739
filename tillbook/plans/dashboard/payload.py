"""The frontend chart payload: all five chart series in one nested record per region filter value."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import (
    LAKH,
    THOUSAND,
    scale_to_units,
    rounded_percent,
    total,
)
from tillbook.model import REGIONS, SEGMENTS
from tillbook.operators.frames import union_by_name
from tillbook.plans.dashboard.filters import (
    ALL,
    QUARTER,
    REGION,
    SEGMENT,
    build_filter_grid,
    explode_filter_combinations,
)
from tillbook.plans.dashboard.panels import category_revenue
from tillbook.sources.outputs import Output

PAYLOAD = "dashboard_payload"


def _build_series(
    measure: str, dimension: str, values: Iterable, condition: Column
) -> Column:
    return F.array(
        [
            total(measure, where=condition & (F.col(dimension) == value))
            for value in values
        ]
    )


def _to_percentages(array_column: str, total_column: str, scale: int) -> Column:
    return F.transform(
        array_column,
        lambda value: F.coalesce(rounded_percent(value, total_column, scale), F.lit(0)),
    )


def _to_thousands(array_column: str) -> Column:
    return F.transform(
        array_column, lambda amount: scale_to_units(amount, THOUSAND, 0).cast("long")
    )


def chart_records(
    sales: DataFrame, customer_counts: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build chart series: arrays for months and quarters (from April), maps for regions, segments and top categories."""
    top_categories = category_revenue(categories).filter(
        (F.col(SEGMENT) == ALL) & (F.col(QUARTER) == ALL)
    )
    top_categories = top_categories.select(
        REGION, F.struct("chart_position", "category", "revenue_lakh").alias("leader")
    )
    combined = union_by_name(
        [
            explode_filter_combinations(
                union_by_name([sales, customer_counts]), REGION
            ),
            top_categories,
            build_filter_grid(sales.sparkSession, REGION),
        ]
    )
    is_current = F.col("is_current")
    series = combined.groupBy(REGION).agg(
        _build_series("revenue", "fiscal_month", range(1, 13), is_current).alias(
            "months"
        ),
        _build_series("revenue", "fiscal_month", range(1, 13), ~is_current).alias(
            "prior_months"
        ),
        _build_series("revenue", "region", REGIONS, is_current).alias("by_region"),
        _build_series("revenue", "segment", SEGMENTS, is_current).alias("by_segment"),
        _build_series("churned", "fiscal_quarter", range(1, 5), is_current).alias(
            "churned"
        ),
        total("revenue", where=is_current).alias("revenue"),
        total(
            "customer_count", where=is_current & (F.col("fiscal_quarter") == 4)
        ).alias("year_end_base"),
        F.sort_array(F.collect_list("leader")).alias("leaders"),
    )
    region_lakh = F.transform(
        "by_region", lambda amount: scale_to_units(amount, LAKH, 1)
    )
    segment_pct = _to_percentages("by_segment", "revenue", 0).cast("array<bigint>")
    return series.select(
        REGION,
        _to_thousands("months").alias("rev_current"),
        _to_thousands("prior_months").alias("rev_prior"),
        F.map_from_arrays(F.lit(list(REGIONS)), region_lakh).alias("regions"),
        F.map_from_arrays(F.lit(list(SEGMENTS)), segment_pct).alias("segments"),
        _to_percentages("churned", "year_end_base", 1).alias("churn_pct"),
        F.map_from_arrays("leaders.category", "leaders.revenue_lakh").alias(
            "categories"
        ),
    )


def publish_payload(records: DataFrame, output: Output) -> DataFrame:
    """Write `chart_records` as JSON Lines, then read them back and return them with maps converted to arrays."""
    return output.write(PAYLOAD, records, "json").select(
        REGION,
        "rev_current",
        "rev_prior",
        F.map_values("regions").alias("region_lakh"),
        F.map_values("segments").alias("segment_pct"),
        "churn_pct",
        F.map_keys("categories").alias("categories"),
        F.map_values("categories").alias("category_lakh"),
    )
