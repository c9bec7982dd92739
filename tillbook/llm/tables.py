"""Schemas and loading helpers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.tables import table_path

COLUMN_TYPES = {
    "documents": {"doc_id": "long", "text": "string", "source": "string"},
    "labels": {"doc_id": "long", "quality": "int"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "long", "embedding": "array<double>"},
}


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a corpus table and cast the required columns to their declared types. Other columns are unchanged."""
    casts = {
        column: F.col(column).cast(data_type)
        for column, data_type in COLUMN_TYPES[table_name].items()
    }
    return spark.read.parquet(table_path(source, table_name)).withColumns(casts)


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels to one `good` flag per `doc_id`, dropping null, invalid and conflicting labels."""
    valid_df = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    min_max_df = valid_df.groupBy("doc_id").agg(
        F.min("quality").alias("worst"), F.max("quality").alias("best")
    )
    return min_max_df.filter("worst = best").select(
        "doc_id", (F.col("best") == 1).alias("good")
    )
