"""Scale a job's task count with its input so that task size stays bounded.

Spark sizes tasks by compressed bytes and caps shuffle partitions at the session's configured count. Rows of ids and
amounts compress well, so they expand by 20x or more when sorted or aggregated.
"""

import math
import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.settings import overridden

ROWS_PER_PARTITION = 500_000
# The salted splits of a hot key are hash-partitioned, so several may land in the same partition.
SPLITS_PER_PARTITION = 4
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Spark ignores `INITIAL_PARTITIONS_SETTING` unless both of these are enabled.
COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
MAX_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 << 20,
}


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def limit_task_size(largest_df: DataFrame) -> AbstractContextManager[None]:
    """Limit the size of scan and shuffle tasks within the block, based on the job's largest input, `largest_df`.

    Unlike `repartition`, this still allows partial aggregation, skew splitting and partition coalescing. Session
    settings that already produce smaller tasks are preserved. Only work executed within the block is affected, so
    results must be written or materialized there.
    """
    conf = largest_df.sparkSession.conf
    coalesce_enabled = all(
        conf.get(key).strip().lower() == "true" for key in COALESCE_SETTINGS
    )
    partitions_setting = (
        INITIAL_PARTITIONS_SETTING if coalesce_enabled else SHUFFLE_PARTITIONS_SETTING
    )
    num_partitions = int(
        conf.get(partitions_setting, None) or conf.get(SHUFFLE_PARTITIONS_SETTING)
    )
    settings = {
        key: min(limit, _parse_bytes(conf.get(key, None) or str(limit)))
        for key, limit in MAX_BYTES.items()
    }
    settings[partitions_setting] = max(
        num_partitions, math.ceil(largest_df.count() / ROWS_PER_PARTITION)
    )
    return overridden(largest_df.sparkSession, settings)


def get_hot_key_salt_counts(df: DataFrame, key: str) -> dict:
    """Map each skewed value of `key` to the number of salt buckets it needs, highest first.

    Each hot key has more rows than fit in one bucket, so there are fewer than `SPLITS_PER_PARTITION` per partition.
    """
    salt_count = F.ceil(
        F.count(key) / math.ceil(ROWS_PER_PARTITION / SPLITS_PER_PARTITION)
    )
    hot_keys = (
        df.groupBy(key).agg(salt_count.alias("_pieces")).filter(F.col("_pieces") > 1)
    )
    return dict(sorted(hot_keys.collect(), key=lambda row: -row["_pieces"]))
