"""Behavioural customer segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.plans.customers.value import recency_frequency_spend
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

MEASURES = ("recency_days", "frequency", "monetary")

# Clip z-scores during training so that an outlier, such as a shared walk-in account, does not get its own cluster.
_MAX_Z_SCORE = 3.5


def customer_clusters(
    tables: Tables, as_of: date, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster buyers with k-means on log-transformed, standardized recency, frequency and spend (RFM).

    Clusters are numbered from 0 in ascending order of spend.
    """
    rfm = materialize(recency_frequency_spend(tables, as_of))
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in MEASURES
    ]
    stats = rfm.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return rfm.withColumn("cluster_id", F.lit(0))

    z_scores = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    clipped = F.array(
        [
            F.least(F.greatest(z, F.lit(-_MAX_Z_SCORE)), F.lit(_MAX_Z_SCORE))
            for z in z_scores
        ]
    )
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    estimator = KMeans(k=num_clusters, seed=seed, tol=1e-2, solver="row")
    model = estimator.fit(rfm.select(array_to_vector(clipped).alias("features")))
    centres = sorted(
        (centre.tolist() for centre in model.clusterCenters()),
        key=lambda centre: centre[::-1],
    )
    distances = F.array(
        [
            sum((F.col("point")[i] - coord) ** 2 for i, coord in enumerate(centre))
            for centre in centres
        ]
    )
    nearest_cluster = (
        F.array_position(distances, F.array_min(distances)).cast("int") - 1
    )
    return (
        rfm.withColumn("point", F.array(z_scores))
        .withColumn("cluster_id", nearest_cluster)
        .drop("point")
    )
