"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
converges in a polylogarithmic number of iterations regardless of path length. The edge count never
grows, and a node's neighbours are aggregated to their minimum rather than collected.
"""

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
)

from erario.operators.staging import checkpoint, prepare_lookup


def build_edges_by_key(df: DataFrame, node_col: str, keys: list[str]) -> DataFrame:
    """Build an edge from each node to the minimum node with the same `keys` values."""
    nodes = df.select(*keys, node_col).distinct()
    min_nodes = nodes.groupBy(*keys).agg(F.min(node_col).alias("_hub"))
    return nodes.join(prepare_lookup(min_nodes), keys).select(node_col, "_hub")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the minimum node of its `component`.

    The minimum nodes themselves and nodes with only self-loops are omitted.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    while True:
        edges = checkpoint(edges.filter(col("high") != col("low")).distinct())
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = prepare_lookup(
        edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    )
    new_low = coalesce("smallest", "low").alias("low")
    return edges.join(min_neighbours, "low", "left").select("high", new_low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = prepare_lookup(
        edges.groupBy("high").agg(F.min("low").alias("smallest"))
    )
    neighbour_edges = edges.join(min_neighbours, "high").select("low", "smallest")
    return min_neighbours.union(neighbour_edges).toDF("high", "low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
