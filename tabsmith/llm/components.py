"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Each step is a per-node minimum and a join, so no task holds a full adjacency list. A chain of ``n``
edges converges in about ``log n`` iterations, each of which is materialized to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.functions import sql
from tabsmith.llm.corpus import join_aggregate, materialize_and_clean_shuffle


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges ``a, b``, map each ``node`` to its ``component``, the smallest reachable node.

    The smallest node of each component has no output row.
    """
    edges = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize_and_clean_shuffle(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize_and_clean_shuffle(
            _small_star(_large_star(edges)).distinct()
        )
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = join_aggregate(edges, min_neighbours, "low", "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = join_aggregate(edges, min_neighbours, "high")
    return joined.selectExpr("IF(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        *sql.aliased_columns(n="count(*)", is_high="bool_or(is_high)")
    )
    return degrees.filter("is_high AND n > 1").count() == 0
