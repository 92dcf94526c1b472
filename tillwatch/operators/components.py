"""Compute connected components by alternating large-star and small-star operations.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the component size, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from tillwatch.operators.hot_groups import find_hot_keys
from tillwatch.operators.keyed import look_up
from tillwatch.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component`` (minimum reachable ID).

    Self-loops are ignored.
    """
    src, dst = map(col, edges.columns)
    endpoints = [greatest(src, dst).alias("node"), least(src, dst).alias("peer")]
    graph = materialize(edges.filter(src != dst).select(*endpoints).distinct())
    while not _is_star_forest(graph):
        hot_keys = find_hot_keys(
            graph.select(explode(array("node", "peer")).alias("end")), "end"
        )
        graph = materialize(_small_star(_large_star(graph, hot_keys), hot_keys))
    roots = graph.select(col("peer").alias("node"), "peer").distinct()
    return graph.unionByName(roots).withColumnRenamed("peer", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("peer", "node")).alias("links_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("links_down").alias("down"), count("*").alias("all")
    )
    return degrees.filter((col("down") > 0) & (col("all") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("peer").alias("lowest"))


def _large_star(edges: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "peer")
    joined = look_up(edges, min_neighbours, "peer", spread_by="node", hot=hot_keys)
    return joined.select("node", coalesce("lowest", "peer").alias("peer"))


def _small_star(edges: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = look_up(
        edges, _min_neighbours(edges), "node", spread_by="peer", hot=hot_keys
    )
    new_src = when(col("peer") == col("lowest"), col("node")).otherwise(col("peer"))
    return joined.select(new_src.alias("node"), col("lowest").alias("peer")).distinct()
