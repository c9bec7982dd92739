"""Range filters that use Parquet min/max statistics to skip data that a join does not need."""

import operator
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 16


def build_range_filter(df: DataFrame, key: str, *group_by: Column | str) -> Column:
    """Build a pushdown predicate of a few ranges that cover every value of the integer `key` in `df`.

    One range is computed per group, so `group_by` must have low cardinality, such as months. Ranges are merged across
    all but the widest gaps to keep the predicate small.
    """
    ranges = sorted(
        row[-2:]
        for row in df.groupBy(*group_by).agg(F.min(key), F.max(key)).collect()
        if row[-1] is not None
    )
    if not ranges:
        return F.lit(False)
    lows = [low for low, _ in ranges]
    highs = list(accumulate((high for _, high in ranges), max))
    gaps = sorted(
        (highs[i - 1] - lows[i], i)
        for i in range(1, len(ranges))
        if lows[i] > highs[i - 1] + 1
    )
    splits = [0, *sorted(i for _, i in gaps[: MAX_RANGES - 1]), len(ranges)]
    return reduce(
        operator.or_,
        (
            F.col(key).between(lows[start], highs[stop - 1])
            for start, stop in pairwise(splits)
        ),
    )
