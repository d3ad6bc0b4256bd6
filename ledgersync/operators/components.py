"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and long paths shrink geometrically. Each step is a per-node
minimum and a join, so no task holds all neighbours of a node.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from ledgersync.operators.lookup import skew_aware_join
from ledgersync.storage.scratch import materialize


def link_by_shared_key(
    df: DataFrame, node_column: str, key_columns: Sequence[str]
) -> DataFrame:
    """Build ``(node, root)`` edges from each node to the smallest node with the same key.

    This gives the same connectivity as linking all pairs within a key, with at most one edge per row.
    """
    shared_keys = (
        df.groupBy(*key_columns)
        .agg(F.min(node_column).alias("root"), F.max(node_column).alias("_last"))
        .filter(col("root") < col("_last"))
    )
    edges = skew_aware_join(df, shared_keys, key_columns, "inner").select(
        col(node_column).alias("node"), "root"
    )
    return edges.filter(col("node") != col("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns and is treated as undirected. Roots have no output row of their own.
    """
    endpoint_columns = edges.columns
    edges = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "links")
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return skew_aware_join(edges, min_neighbours, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = skew_aware_join(edges, _find_min_neighbours(edges), ["node"], "inner")
    return joined.select(node.alias("node"), col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in that edge only."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    node_stats = endpoints.groupBy("id").agg(
        count("*").alias("links"), F.max("points").alias("points")
    )
    return node_stats.filter(col("points") & (col("links") > 1)).isEmpty()
