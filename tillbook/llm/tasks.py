"""Helpers for running this package's Python code in Spark tasks, on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.files import resolve_hadoop_path, write_bytes
from tillbook.sources.scratch import new_folder

PACKAGE_DIR = Path(__file__).parents[1]

# Intermediate arrays are several times larger than the input text; this limit keeps them close to the CPU cache size.
SLICE_BYTES = 1 << 21

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it does not need to be installed on them."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_folder(spark, 'code')}.zip"
        write_bytes(spark, path, buffer.getvalue())
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
        spark.sparkContext.addPyFile(file_system.makeQualified(hadoop_path).toString())
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - sizes[start] + max_size,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def as_bytes(values: pa.Array) -> np.ndarray:
    """Convert an Arrow string or binary array to a NumPy array of `bytes` objects."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    slice_bytes: int = SLICE_BYTES,
) -> pa.Array:
    """Apply `func`, which returns one value per text, to slices of about `slice_bytes`. Texts are never split."""
    return pa.concat_arrays(
        [
            func(texts[chunk])
            for chunk in slice_by_size(byte_lengths(texts), slice_bytes)
        ]
    )


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, using `apply_in_slices`. Nulls are treated as empty strings."""
    ship_package(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        values = apply_in_slices(
            func, texts.fill_null("") if texts.null_count else texts, slice_bytes
        )
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return values

    return F.arrow_udf(apply, return_type)(text.cast("string"))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Distribute this package to the executors, then apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)
