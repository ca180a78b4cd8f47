"""Connected components by alternating star contractions.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter, and the
edge list never grows. Neighbourhoods are reduced with `min`, so the neighbours of a high-degree
node are never collected.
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

from tailrace.operators.joins import aggregate_for_skewed_join
from tailrace.session import checkpointed


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` that has an edge to another with the minimum node ID in its `component`."""
    canonical_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    ).where("high <> low")
    canonical_edges = checkpointed(canonical_edges.distinct())
    while not _is_star_forest(canonical_edges):
        canonical_edges = checkpointed(_small_star(_large_star(canonical_edges)))
    members = explode(array("high", "low")).alias("node")
    return canonical_edges.select(members, col("low").alias("component")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skewed_join(edges, "high", F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = edges.join(_min_neighbours(edges), "high")
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    violates_star = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )
