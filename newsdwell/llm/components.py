"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum, which is partially aggregated map-side, and a skew join that Spark can
split. Components can therefore be arbitrarily large, and a path graph converges in O(log n) steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdwell.llm.corpus import stored
from newsdwell.operators.skew import skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The smallest node of each component has no output row of its own.
    """
    edges = stored(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)).distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "end", "has_root"
        )
    )
    node_flags = endpoints.groupBy("end").agg(
        (F.max("has_root") & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").count() == 0


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its root."""
    joined = skew_join(
        edges, _min_roots(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return skew_join(edges, _min_roots(edges), "node").select(
        node.alias("node"), F.col("least").alias("root")
    )
