"""K-means clustering of device embeddings."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.vectors import divide_vector, squared_distance
from newsdwell.operators.learning import fit_kmeans, with_prediction
from newsdwell.operators.skew import skew_join
from newsdwell.operators.vector_sums import sum_vectors
from newsdwell.plans.entities import stored_device_vectors
from newsdwell.plans.serving import current_tables
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize

MAX_CLUSTERS = 200
DEVICES_PER_CLUSTER = 10
KMEANS_ITERATIONS = 20
# K-means is sensitive to centroid initialization, so keep the best of several restarts.
KMEANS_STARTS = 4


def cluster_devices(
    vectors: DataFrame, seed: int, max_clusters: int, starts: int
) -> DataFrame:
    """Add a k-means ``cluster_id``, using one cluster per ten devices, capped at ``max_clusters``."""
    num_devices = vectors.count()
    num_clusters = min(max_clusters, math.ceil(num_devices / DEVICES_PER_CLUSTER))
    if num_clusters < 2:
        return vectors.withColumn("cluster_id", F.lit(0).cast("long"))
    model = fit_kmeans(
        KMeans(k=num_clusters, seed=seed, maxIter=KMEANS_ITERATIONS),
        vectors,
        "device_id",
        num_devices,
        starts,
    )
    return with_prediction(
        vectors,
        model,
        "embedding",
        F.col("prediction").cast("long").alias("cluster_id"),
    )


def with_squared_distance(clustered: DataFrame, dimensions: int) -> DataFrame:
    """Add each vector's squared distance to its cluster centroid."""
    sums = sum_vectors(clustered, ["cluster_id"], dimensions)
    centroids = sums.select(
        "cluster_id", divide_vector("embedding", "vector_count").alias("centre")
    )
    distance = squared_distance("embedding", "centre")
    return skew_join(clustered, centroids, "cluster_id").select(
        *clustered.columns, distance.alias("squared_distance")
    )


def device_kmeans(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    max_clusters: int = MAX_CLUSTERS,
    starts: int = KMEANS_STARTS,
) -> DataFrame:
    """Cluster the stored device vectors and write each device's cluster and squared distance to its centroid."""
    vectors = stored_device_vectors(
        current_tables(spark, data_dir, run).device_store, run.dimensions
    )
    clustered = materialize(cluster_devices(vectors, run.seed, max_clusters, starts))
    distances = with_squared_distance(clustered, run.dimensions).drop("embedding")
    return Outputs(spark, run).parquet("device_clusters", distances)
