"""Join helpers for skewed keys and for matching small feeds against large tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillbook.sizing import get_hot_key_salt_counts

BITMAP_WORDS = 1 << 20


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str | list[str],
    how: str = "inner",
    spread_by: str | None = None,
    for_buckets: bool = False,
) -> DataFrame:
    """Join a possibly skewed `df` to a `dimension` with one row per key. Supports inner, left and semi joins.

    Spark broadcasts the dimension if its measured size is small. Otherwise, adaptive query execution (AQE) splits a
    hot key across tasks, but only if both sides come directly from a shuffle and no downstream step relies on the
    output partitioning. Joining on a one-to-one transform of the key, which nothing else is partitioned by,
    guarantees both, even when the dimension is aggregated by that key.

    AQE detects skew by compressed size and may be disabled. To salt hot keys into bounded groups in any session, set
    `spread_by` to a column that varies within a key. This eagerly counts the rows of `df` by key.

    `for_buckets` partitions by the original key, as `bucketBy` does, so the result can be written without another
    shuffle. A write does not rely on the partitioning, so a hot key is still split if both sides are plain scans.
    """
    keys = [key] if isinstance(key, str) else key
    if spread_by and (salt_counts := get_hot_key_salt_counts(df, keys[0])):
        num_salts = _salt_count(F.col(keys[0]), salt_counts)
        salted_df = df.withColumn("_piece", F.pmod(F.hash(spread_by), num_salts))
        replicated_dim = dimension.withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return join_dimension(salted_df, replicated_dim, [*keys, "_piece"], how).drop(
            "_piece"
        )
    is_string_key = isinstance(dimension.schema[keys[0]].dataType, StringType)
    key_exprs = [
        F.reverse(keys[0]) if is_string_key else F.bitwise_not(keys[0]),
        *map(F.col, keys[1:]),
    ]
    if for_buckets:
        key_exprs[0] = F.col(keys[0])
    join_keys = {f"_{name}_image": expr for name, expr in zip(keys, key_exprs)}
    keyed_dim = dimension.withColumns(join_keys).drop(*keys)
    return df.join(
        keyed_dim, [expr == F.col(name) for name, expr in join_keys.items()], how
    ).drop(*join_keys)


def _salt_count(key: Column, salt_counts: dict) -> Column:
    # Map lookups are linear scans, so only perform them for hot keys.
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    return F.when(key.isin(*salt_counts), F.element_at(salt_count_map, key)).otherwise(
        1
    )


def filter_by_keys(df: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key occurs in `records`.

    The left side of an outer or anti join cannot be broadcast, so checking a few records against a large table
    would shuffle the whole table. Prefiltering it with a semi join, which can use a broadcast, needs only a scan.
    """
    return df.join(records.select(key).distinct(), key, "left_semi")


def split_by_key_bitmap(
    df: DataFrame, records: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose integer key may occur in `records` and rows whose key cannot.

    Each key in `records` sets a bit in a bitmap of at most `BITMAP_WORDS` words, which can be broadcast regardless of
    the number of keys. Keys can collide, so the first DataFrame may contain false positives.
    """
    hash_sql = f"xxhash64(shiftright(bigint({key}), 6))"
    word_index = F.expr(f"pmod({hash_sql}, {BITMAP_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int(({key} ^ shiftright({hash_sql}, 32)) & 63))")
    bitmap = F.broadcast(
        records.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")
