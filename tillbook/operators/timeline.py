"""Gap filling for sparse time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators.frames import union_by_name
from tillbook.sources.scratch import materialize


def fill_gaps(df: DataFrame, key_col: str, time_col: str, step: str) -> DataFrame:
    """Return one row per key and `step` (`DAY` or `MONTH`) between the global minimum and maximum of `time_col`.

    All other columns are treated as additive measures and are 0 in the added rows.
    """
    df = materialize(df)
    timeline = df.agg(
        F.sequence(F.min(time_col), F.max(time_col), F.expr(f"INTERVAL 1 {step}"))
    ).scalar()
    date_spine = (
        df.select(key_col)
        .distinct()
        .withColumn(time_col, timeline)
        .withColumn(time_col, F.explode(time_col))
    )
    measures = [
        total(name).alias(name)
        for name in df.columns
        if name not in (key_col, time_col)
    ]
    return union_by_name([df, date_spine]).groupBy(key_col, time_col).agg(*measures)
