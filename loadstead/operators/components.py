"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and
the number of iterations scales with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstead.operators.joins import salted_lookup_join
from loadstead.sources.staging import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink each node's larger neighbours to its smallest neighbour, if that is smaller than the node itself."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return salted_lookup_join(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame, materialized_edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them.

    `materialized_edges` has the same `high` endpoints as `edges` and is used to detect hot keys.
    """
    relinked = salted_lookup_join(
        edges, _min_neighbours(edges), ["high"], probed=materialized_edges
    )
    return relinked.selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_high) and count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given a two-column edge list, label each `node` with the smallest node in its `component`.

    The smallest node of each component and isolated nodes are omitted.
    """
    node_cols = pairs.columns
    oriented = pairs.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = materialize(oriented.filter("high != low").distinct(), "components")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), edges), "components")
    return edges.toDF("node", "component")
