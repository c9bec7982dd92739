"""A Parquet table with exactly-once updates from micro-batches."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillbook.sources.files import (
    child,
    escape_glob,
    exists,
    matching,
    read_bytes,
    touch,
    write_bytes,
)
from tillbook.sources.outputs import Output

BATCH, PART = "batch", "part"
CONTENTS = "_contents.json"
COMPLETE = "_COMPLETE"
LATEST = "_latest"

# Maps each partition to its deltas as [batch ID, compaction level] pairs, oldest first.
Contents = dict[str, list[list[int]]]


def partition_by_id_range(key: str) -> str:
    """Return SQL mapping ranges of ~1M IDs to 64 partitions. IDs increase over time, so a batch touches only a few."""
    return f"pmod(shiftright({key}, 20), 64)"


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table. Each batch writes a directory of changed rows (deltas) and a manifest of active deltas.

    A batch is committed once its completion marker exists. A replayed batch overwrites the same directory, and
    `read(before=batch_id)` returns the same snapshot as on the first attempt. Without a `key`, upserts only append.

    Rows are partitioned by `partition`, a SQL expression that maps each key to one of a few integers. When a
    partition has `max_change_sets` deltas at the same compaction level, the next batch compacts them into one. Write
    amplification is therefore logarithmic, and unchanged partitions are never rewritten.
    """

    output: Output
    name: str
    schema: StructType
    key: Sequence[str] = ()
    partition: str = "0"
    max_change_sets: int = 8

    @classmethod
    def open(cls, spark: SparkSession, location: str, name: str) -> "LiveTable":
        """Open an existing table in a streaming job's output, whether or not the job is running."""
        table = cls(Output(spark, location), name, StructType())
        if not table.is_started():
            raise FileNotFoundError(f"no batch of {name} is complete in {location}")
        manifest = table._described(table._latest())
        schema = StructType.fromJson(manifest["schema"])
        return cls(table.output, name, schema, manifest["key"], manifest["partition"])

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch `before`. `where` is a key filter pushed to the scan."""
        contents = self._contents(before)
        df = (
            self._scan(contents)
            if where is None
            else self._scan(contents).filter(where)
        )
        return (
            self._newest(df)
            if any(len(deltas) > 1 for deltas in contents.values())
            else df.drop(BATCH)
        )

    def is_started(self, before: int | None = None) -> bool:
        return self._latest() >= 0 if before is None else before > 0

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the entire table with `df`."""
        self._commit(
            batch_id, {part: [[batch_id, 0]] for part in self._write(df, batch_id)}
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, replacing existing rows with the same key."""
        contents = self._contents(batch_id)
        threshold = self.max_change_sets
        to_compact = {
            part: deltas[-threshold:]
            for part, deltas in contents.items()
            if len(deltas) >= threshold
        }
        to_compact = {
            part: deltas
            for part, deltas in to_compact.items()
            if deltas[0][1] == deltas[-1][1]
        }
        if to_compact:
            df = self._newest(
                df.select(*self.schema.names, F.lit(batch_id).alias(BATCH)).union(
                    self._scan(to_compact)
                )
            )
        for part in self._write(df, batch_id):
            deltas = contents.get(part, [])
            contents[part] = (
                [*deltas[:-threshold], [batch_id, deltas[-1][1] + 1]]
                if part in to_compact
                else [*deltas, [batch_id, 0]]
            )
        self._commit(batch_id, contents)

    def obsolete_folders(self) -> list[str]:
        """List directories not needed by the table or a replay of its last batch. Only these are safe to delete."""
        latest_id = self._latest()
        referenced = {
            name
            for before in (max(latest_id, 0), latest_id + 1)
            for name in self._names(self._contents(before))
        }
        delta_dirs = matching(
            self.output.spark,
            child(escape_glob(self._path()), f"{BATCH}=*", f"{PART}=*"),
        )
        return [
            delta_dir
            for delta_dir in delta_dirs
            for batch, part in [delta_dir.split("/")[-2:]]
            if f"{batch}/{part}" not in referenced
            and int(batch.partition("=")[2]) < latest_id
        ]

    def _path(self, *segments: str) -> str:
        return child(self.output.location, self.name, *segments)

    def _is_complete(self, batch_id: int) -> bool:
        return exists(self.output.spark, self._path(f"{BATCH}={batch_id}", COMPLETE))

    def _latest(self) -> int:
        """Return the last committed batch ID, or -1. The pointer is only a hint; it may be stale or partly written."""
        pointer_path = self._path(LATEST)
        batch_id = (
            int(
                exists(self.output.spark, pointer_path)
                and read_bytes(self.output.spark, pointer_path)
                or 0
            )
            - 1
        )
        while self._is_complete(batch_id + 1):
            batch_id += 1
        return batch_id

    def _described(self, batch_id: int) -> dict:
        return json.loads(
            read_bytes(self.output.spark, self._path(f"{BATCH}={batch_id}", CONTENTS))
        )

    def _contents(self, before: int | None) -> Contents:
        batch_id = self._latest() if before is None else before - 1
        return self._described(batch_id)["contents"] if batch_id >= 0 else {}

    @staticmethod
    def _names(contents: Contents) -> Iterable[str]:
        return (
            f"{BATCH}={batch_id}/{PART}={part}"
            for part, deltas in contents.items()
            for batch_id, _ in deltas
        )

    def _write(self, df: DataFrame, batch_id: int) -> list[str]:
        """Write `df` to the batch directory and return the partition values written."""
        if self._is_complete(batch_id + 1):
            raise RuntimeError(
                f"{self.name} is ahead of the stream's checkpoint; start again with a new output"
            )
        typed_df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        batch_dir = self._path(f"{BATCH}={batch_id}")
        writer = typed_df.withColumn(PART, F.expr(self.partition)).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(batch_dir, "overwrite", PART)
        partition_dirs = matching(
            self.output.spark, child(escape_glob(batch_dir), f"{PART}=*")
        )
        return [path.rpartition("=")[2] for path in partition_dirs]

    def _commit(self, batch_id: int, contents: Contents) -> None:
        spark = self.output.spark
        batch_dir = self._path(f"{BATCH}={batch_id}")
        metadata = {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "partition": self.partition,
        }
        write_bytes(
            spark,
            child(batch_dir, CONTENTS),
            json.dumps(metadata | {"contents": contents}).encode(),
        )
        touch(spark, child(batch_dir, COMPLETE))
        write_bytes(spark, self._path(LATEST), str(batch_id).encode())

    def _scan(self, contents: Contents) -> DataFrame:
        schema = StructType([*self.schema, StructField(BATCH, LongType())])
        spark = self.output.spark
        if not contents:
            return spark.sql(
                f"SELECT inline(cast(NULL AS array<{schema.simpleString()}>)) LIMIT 0"
            )
        reader = spark.read.schema(schema).option("basePath", self._path())
        return reader.parquet(*map(self._path, self._names(contents))).select(
            schema.names
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df.drop(BATCH)
        return (
            df.groupBy(*self.key)
            .agg(F.max_by(F.struct(self.schema.names), BATCH).alias("row"))
            .select("row.*")
        )
