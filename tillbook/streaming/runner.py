"""File stream sources and streaming query lifecycle management."""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.model import SCHEMAS
from tillbook.sources.files import child, escape_glob, matching
from tillbook.sources.outputs import Output
from tillbook.sources.scratch import is_local

log = logging.getLogger(__name__)

BATCH_BYTES_PER_CORE = 512 * 2**20

# State is unbounded without watermarks, so it must be stored on disk and checkpointed incrementally.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each state store preallocates megabytes of disk regardless of size, and a join has four per partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_SHUFFLE_PARTITIONS = 200

_query_start_lock = threading.Lock()


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query retains the configs it was started with.

    Spark never adjusts the number of state partitions, so it defaults to the number of cores here.
    On a cluster, Spark's default is the lower bound because some executors may not have registered yet.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        1 if is_local(spark) else DEFAULT_SHUFFLE_PARTITIONS,
    )
    defaults = STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)}
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass
class StreamRun:
    """A single run of a streaming job.

    By default it processes the available files and terminates. If `every` is set to a trigger interval, such as
    `"1 minute"`, it polls for new files until stopped.
    """

    source: str
    output: Output
    every: str | None = None
    _queries: list[StreamingQuery] = field(default_factory=list, init=False)

    def read(self, name: str) -> DataFrame:
        """Read a source table or feed as a stream with its declared schema, regardless of file age."""
        spark = self.output.spark
        # Unlike a plain path, a glob pattern also supports single-file tables.
        pattern = child(escape_glob(self.source), f"{{{name}.parquet}}")
        if not matching(spark, pattern):
            raise FileNotFoundError(f"there is no {name}.parquet in {self.source}")
        reader = spark.readStream.schema(SCHEMAS[name]).options(
            maxBytesPerTrigger=BATCH_BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism,
            maxFileAge="36500d",
            recursiveFileLookup=True,
        )
        return reader.parquet(pattern)

    def start(self, name: str, writer: DataStreamWriter) -> None:
        """Start a streaming query that checkpoints to `checkpoints/<name>` in the output directory."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_dir = child(self.output.location, "checkpoints", name)
        with _default_state_settings(self.output.spark):
            self._queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
            )
        log.info("streaming %s into %s", name, self.output.location)

    def append_to(self, name: str, stream_df: DataFrame, output: Output) -> None:
        """Start a query that appends `stream_df` to a Parquet dataset with exactly-once semantics."""
        self.start(
            name,
            stream_df.writeStream.format("parquet").option("path", output.path(name)),
        )

    def wait(self) -> None:
        """Block until all started queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self._queries]):
                continue
        finally:
            for query in self._queries:
                query.stop()
            self._queries.clear()
