"""Output locations and dataset writers for jobs."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.parallel import run_concurrently
from tillbook.sources.files import child, escape_glob, matching, qualify_path, touch
from tillbook.sources.formats import read_files, write_files
from tillbook.sources.scratch import new_folder
from tillbook.sources.tables import table_path

log = logging.getLogger(__name__)

REFRESHED = "_refreshed"


@dataclass(frozen=True)
class Output:
    """A directory of named datasets with the same layout as a source, so downstream jobs can read it.

    Each write overwrites only the target dataset, which makes a job safe to rerun after a failure.
    """

    spark: SparkSession
    location: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, source: str, location: str | None
    ) -> "Output":
        """Create the output for a job that reads `source`, defaulting to a new directory on shared storage."""
        if location is None:
            return cls(spark, new_folder(spark, "output"))
        if f"{qualify_path(spark, source)}/".startswith(
            f"{qualify_path(spark, location)}/"
        ):
            raise ValueError(
                f"the output location {location} must not contain the source {source}"
            )
        return cls(spark, str(location))

    @property
    def quarantine(self) -> "Output":
        """The output for rejected rows."""
        return self.folder("quarantine")

    def folder(self, name: str) -> "Output":
        return Output(self.spark, child(self.location, name))

    def path(self, name: str, file_format: str = "parquet") -> str:
        return table_path(self.location, name, file_format)

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a dataset to the directory `<name>.<format>` and return a DataFrame that reads it back."""
        path = self.path(name, file_format)
        write_files(df, path, file_format, "overwrite", partition_by)
        log.info("wrote %s", path)
        return read_files(self.spark, path, file_format, df.schema).select(df.columns)

    def write_all(
        self, datasets: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Write independent datasets concurrently and return DataFrames that read them back, keyed by name."""
        write_tasks = [
            partial(self.write, name, df, file_format) for name, df in datasets.items()
        ]
        return dict(zip(datasets, run_concurrently(self.spark, *write_tasks)))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet dataset written by an earlier job."""
        return read_files(self.spark, self.path(name), "parquet", schema).select(
            schema.names
        )

    def note_refreshed(self, name: str, partitions: Collection) -> list[str]:
        """Mark `partitions` as refreshed and return all partitions refreshed since the dataset's last full write.

        A refresh must also reprocess previously refreshed partitions, as a newer record may revert an older correction.
        """
        marker_dir = child(self.path(name), REFRESHED)
        for partition in partitions:
            touch(self.spark, child(marker_dir, str(partition)))
        return sorted(
            path.rpartition("/")[2]
            for path in matching(self.spark, child(escape_glob(marker_dir), "*"))
        )

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, partitions: Collection[str]
    ) -> None:
        """Overwrite the given partitions of a Parquet dataset with the materialized `df`, leaving others unchanged."""
        path = self.path(name)
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", column
        )
        # Dynamic partition overwrite skips partitions with no incoming rows, so clear those explicitly.
        for stale_part in sorted(
            set(partitions)
            - {str(value) for (value,) in df.select(column).distinct().collect()}
        ):
            df.drop(column).limit(0).write.parquet(
                child(path, f"{column}={stale_part}"), "overwrite"
            )
        log.info("rewrote %d partitions of %s", len(partitions), path)
