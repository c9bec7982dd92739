"""Job-scoped overrides of Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

AUTO_BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"

_settings_lock = Lock()
# For each overridden setting: the session's original value, followed by the active overrides.
_setting_stacks: dict[tuple[SparkSession, str], list] = {}


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply `settings` within the block. Original values are restored even if blocks overlap across threads."""
    with _settings_lock:
        for key, value in settings.items():
            _setting_stacks.setdefault(
                (spark, key), [spark.conf.get(key, None)]
            ).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key, value in settings.items():
                original, *overrides = _setting_stacks.pop((spark, key))
                overrides.remove(value)
                if overrides:
                    _setting_stacks[spark, key] = [original, *overrides]
                    spark.conf.set(key, overrides[-1])
                elif original is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)


def adaptive_broadcasts_only(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, allow automatic broadcast joins only when AQE runtime statistics show that a side is small.

    Spark's static estimate uses compressed file sizes and ignores rows added by `explode`. It can be hundreds of
    times too low, and broadcast data must fit in the memory of a single process.
    """
    threshold = spark.conf.get(ADAPTIVE_BROADCAST_SETTING, None) or spark.conf.get(
        AUTO_BROADCAST_SETTING
    )
    return overridden(
        spark, {ADAPTIVE_BROADCAST_SETTING: threshold, AUTO_BROADCAST_SETTING: -1}
    )
