"""Materialization of intermediate results on shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import child, resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_stage_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session runs in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_dir = f"tillbook-{spark.sparkContext.applicationId}"
    return child(shared_folder(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to a temporary Parquet table in the shared directory and return a DataFrame that reads it back.

    This truncates the lineage and freezes the values. Unlike a cache it survives executor loss, and unlike an RDD
    checkpoint it supports column pruning and gives the planner accurate size statistics. Each call creates a
    uniquely named table, which is deleted by `delete_materialized` or when the application exits.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "stage")
    rows.write.parquet(path, mode="errorifexists", compression=compression)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _stage_paths[materialized_df] = path
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames that are no longer needed. Only accepts results of `materialize`."""
    for df in dfs:
        if df not in _stage_paths:
            raise ValueError(
                "only a frame that `materialize` returned can be released, and only once"
            )
        file_system, hadoop_path = resolve_hadoop_path(
            df.sparkSession, _stage_paths.pop(df)
        )
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize `rows` as the next iteration's state, then delete the files backing `previous_df`."""
    next_df = materialize(rows)
    delete_materialized(previous_df)
    return next_df


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up shuffle files as each query ends instead of waiting for garbage collection.

    A job with many materialized steps then only needs enough local disk for its largest step.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Partitions on a lost executor are recomputed from the lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
