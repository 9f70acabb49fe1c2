"""Connected components of a graph of any size and diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cubeloom.operators.joins import skew_aware_join
from cubeloom.workspace import checkpoint, snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` must have two columns of the same orderable type. Large-star and small-star steps
    (Kiveris et al., 2014) shorten paths geometrically and never add edges. Minimum neighbours are
    found by partial aggregation, so a high-degree node's neighbours are never collected.
    """
    src, dst = map(col, edges.columns)
    directed_edges = edges.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    directed_edges = snapshot(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = snapshot(_small_star(checkpoint(_large_star(directed_edges))))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(col("node").alias("_end")).agg(
        F.min("root").alias("_least")
    )
    min_neighbours = checkpoint(min_neighbours.withColumnRenamed("_end", "root"))
    joined = skew_aware_join(
        edges, min_neighbours, ["root"], spread_by=["node"], how="left"
    )
    return joined.select("node", coalesce("_least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("_least"))
    child = when(col("root") == col("_least"), col("node")).otherwise(col("root"))
    joined = skew_aware_join(
        edges, checkpoint(min_neighbours), ["node"], spread_by=["root"]
    )
    return joined.select(child.alias("node"), col("_least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("_is_node", "_end")
    )
    degrees = endpoints.groupBy("_end").agg(
        F.max("_is_node").alias("_is_node"), count("*").alias("_uses")
    )
    return degrees.where((col("_is_node") == 1) & (col("_uses") > 1)).isEmpty()
