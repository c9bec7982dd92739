"""Ordered window calculations over groups that are too large for one task.

A Spark window sends each group to a single task. To avoid that, each group is split into consecutive *blocks*
(hours, price bands, range partitions). The window runs within each block, and the result is combined with a
second window over one aggregated row per block.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.sources.scratch import materialize

BLOCK = "_block"


class WindowMeasure(NamedTuple):
    """A window calculation that can be applied both within a block and across per-block aggregates."""

    value: Column
    summarize: Callable[[Column], Column]
    run: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure that sums the preceding rows in the group, or 0 for the first row."""
    return WindowMeasure(
        value,
        F.sum,
        lambda column, window: F.coalesce(
            F.sum(column).over(_preceding_frame(window)), F.lit(0)
        ),
        lambda local_sum, block_offset: local_sum + block_offset,
    )


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure that sums all rows in the group."""
    return WindowMeasure(
        value,
        F.sum,
        lambda column, window: F.sum(column).over(_unbounded_frame(window)),
        lambda block_total, group_total: group_total,
    )


def last_before(value: Column) -> WindowMeasure:
    """Return a measure for the last preceding non-null value.

    Values must increase with the sort order, e.g. a struct whose first field is the sort key.
    """
    return WindowMeasure(
        value,
        F.max,
        lambda column, window: F.last(column, True).over(_preceding_frame(window)),
        F.coalesce,
    )


def next_after(value: Column) -> WindowMeasure:
    """Return a measure for the next row's value. Values must be non-null and increase with the sort order."""
    return WindowMeasure(
        value, F.min, lambda column, window: F.lead(column).over(window), F.coalesce
    )


def with_window_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    **measures: WindowMeasure
) -> DataFrame:
    """Add a column for each of `measures`, partitioned by `group_cols` and sorted by `order`.

    `block` must be non-decreasing in the sort order, and neither it nor the group columns may be null.
    """
    df = df.withColumn(BLOCK, block)
    cross_block_window = Window.partitionBy(*group_cols).orderBy(BLOCK)
    block_window = Window.partitionBy(*group_cols, BLOCK).orderBy(*order)
    block_aggs = df.groupBy(*group_cols, BLOCK).agg(
        *[m.summarize(m.value).alias(name) for name, m in measures.items()]
    )
    cross_block_values = block_aggs.withColumns(
        {name: m.run(F.col(name), cross_block_window) for name, m in measures.items()}
    )
    measure_exprs = {
        name: m.combine(m.run(m.value, block_window), F.col(name))
        for name, m in measures.items()
    }
    return (
        df.join(cross_block_values, [*group_cols, BLOCK])
        .withColumns(measure_exprs)
        .drop(BLOCK)
    )


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    return (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(BLOCK, F.spark_partition_id())
    )


def with_range_window_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure
) -> DataFrame:
    """Apply `with_window_measures` using range partitions as blocks, which stay balanced on skewed data.

    The partitions are materialized because their bounds are sampled and could change on recomputation.
    """
    return with_window_measures(
        materialize(_range_partition_and_sort(df, [*group_cols, *order])),
        group_cols,
        F.col(BLOCK),
        order,
        **measures
    )


def with_global_window_measures(
    df: DataFrame, order: Sequence[Column | str], **measures: WindowMeasure
) -> DataFrame:
    """Apply `with_range_window_measures` to the whole DataFrame as a single group."""
    return with_range_window_measures(df, [], order, **measures)


def assign_ids(
    df: DataFrame, id_col: str, order: Sequence[Column | str], first: int = 1
) -> DataFrame:
    """Assign consecutive IDs starting at `first` with a single shuffle, sorted by `order`, which must have no ties.

    Rows are numbered within each range partition. The offsets, one row per partition, are then broadcast back.
    """
    partitioned = materialize(
        _range_partition_and_sort(df, order).withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )
    partition_stats = partitioned.groupBy(BLOCK).agg(
        F.count("*").alias("size"), F.min(id_col).alias("lowest")
    )
    preceding_count = F.sum("size").over(Window.orderBy(BLOCK)) - F.col("size")
    offsets = partition_stats.select(
        BLOCK, (preceding_count - F.col("lowest")).alias("_offset")
    )
    numbered = partitioned.join(F.broadcast(offsets), BLOCK).withColumn(
        id_col, F.col(id_col) + F.col("_offset") + first
    )
    return numbered.drop(BLOCK, "_offset")
