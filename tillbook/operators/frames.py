"""Small helpers for assembling DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_dimension_grid(spark: SparkSession, **dimensions: Sequence) -> DataFrame:
    """Build the Cartesian product of a few constant lists, so reports can include combinations that have no data."""
    grid = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.select(*dimensions)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the `row_number` limit before the shuffle, so a large group shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
