"""Layout metadata for a directory of partitioned and bucketed tables, reusable across Spark sessions.

Spark only uses bucketing for tables in its catalog, which by default does not outlive the session. A manifest stored
alongside the tables holds the metadata needed to register them again.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import CUSTOMERS, LINES, ORDERS, SCHEMAS
from tillbook.sources.files import child, exists, qualify_path, read_bytes, write_bytes

MANIFEST = "_layout.json"
DATABASE = "tillbook"
ORDER_MONTH = "order_month"
REGION_GROUP = "region_group"

PARTITION_COLUMNS = {
    CUSTOMERS.name: REGION_GROUP,
    ORDERS.name: ORDER_MONTH,
    LINES.name: ORDER_MONTH,
}
BUCKET_SORT_COLUMNS = {ORDERS.name: "customer_id", LINES.name: "order_id"}

# Spark's check-then-create of a catalog entry is not atomic, so access from concurrent threads must be serialized.
CATALOG_LOCK = Lock()


@dataclass(frozen=True)
class Layout:
    """Bucketing metadata: orders and lines are bucketed by order ID per month. `version` is unique to each write."""

    buckets: int
    version: int = field(default_factory=lambda: uuid.uuid4().int >> 64)

    @classmethod
    def find(cls, spark: SparkSession, location: str) -> "Layout | None":
        """Load the layout from a directory's manifest, or return None if there is no manifest."""
        if not exists(spark, child(location, MANIFEST)):
            return None
        manifest = read_bytes(spark, child(location, MANIFEST))
        if not manifest:
            raise RuntimeError(
                f"the tables in {location} are only partly written; run warehouse_layout again"
            )
        return cls(**json.loads(manifest))

    @staticmethod
    def withdraw(spark: SparkSession, location: str) -> None:
        """Invalidate the manifest to block reads during a rewrite, as a stale bucket count gives incorrect joins."""
        write_bytes(spark, child(location, MANIFEST), b"")

    def publish(self, spark: SparkSession, location: str) -> None:
        write_bytes(spark, child(location, MANIFEST), json.dumps(asdict(self)).encode())

    def catalog_name(self, table_name: str) -> str:
        return f"{DATABASE}.{table_name}_{self.version:x}"

    def open_table(self, spark: SparkSession, table_name: str, path: str) -> DataFrame:
        """Register a partitioned external table without modifying its files, and return it as a DataFrame."""
        catalog_table = self.catalog_name(table_name)
        ddl = f"({SCHEMAS[table_name].toDDL()}) USING parquet PARTITIONED BY ({PARTITION_COLUMNS[table_name]} STRING)"
        if sort_column := BUCKET_SORT_COLUMNS.get(table_name):
            ddl += f" CLUSTERED BY (order_id) SORTED BY ({sort_column}) INTO {self.buckets:d} BUCKETS"
        table_uri = qualify_path(spark, path)
        create_database(spark, DATABASE, table_uri.rpartition("/")[0])
        with CATALOG_LOCK:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {catalog_table} {ddl} LOCATION :folder",
                {"folder": table_uri},
            )
            spark.catalog.recoverPartitions(catalog_table)
        return spark.table(catalog_table)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        {"name": name, "location": qualify_path(spark, location)},
    )
