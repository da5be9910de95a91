"""Connected components by alternating star contractions.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
halves long paths and needs only each node's minimum neighbour, so the edges of a high-degree
node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.operators.joins import lookup
from tilth.session import staged


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the minimum node (``root``) of its component.

    Root nodes have no row of their own.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = staged(edges.filter(F.col("high") > F.col("low")).distinct())
    while True:
        edges = staged(_small_star(_shortcut_edges(edges.select("high", "low"))))
        if edges.filter("moved").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if any (pointer jumping)."""
    joined = lookup(
        edges, _find_min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    needs_relink = F.col("low") != F.col("lowest")
    return (
        lookup(edges, _find_min_neighbours(edges), ["high"])
        .select(
            F.when(needs_relink, F.col("low")).otherwise(F.col("high")),
            "lowest",
            F.col("moved") | needs_relink,
        )
        .toDF("high", "low", "moved")
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
