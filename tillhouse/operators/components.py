"""Connected components using the alternating large-star/small-star algorithm.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
iterations are logarithmic in component size, and no task holds a full adjacency list in memory.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.operators.skew import is_broadcastable
from tillhouse.storage.scratch import materialize, materialize_with_metrics


def find_connected_components(
    memberships: DataFrame, node_col: str, link_col: str
) -> DataFrame:
    """Group nodes that are connected, directly or transitively, by shared ``link_col`` values.

    Returns ``node_col`` and ``leader``, the smallest node in its component, for every node that is
    not itself a leader. Nodes that share a value are connected to the smallest of them rather than
    pairwise, so a value shared by n nodes produces O(n) edges.
    """
    node_links = memberships.select(F.col(node_col).alias("high"), link_col)
    bounds = node_links.groupBy(link_col).agg(
        F.min("high").alias("low"), F.max("high").alias("highest")
    )
    shared_links = materialize(
        bounds.where(F.col("low") != F.col("highest")).drop("highest")
    )
    if not is_broadcastable(shared_links):
        # Identical rows get the same salt, so deduplicate them before a shuffle join.
        node_links = materialize(node_links.distinct())
    pairs = lookup(node_links, {link_col: shared_links}, ["high"], "inner")
    edges = materialize(
        pairs.select("high", "low").where(F.col("high") != F.col("low")).distinct()
    )

    # Edges point from the larger node to the smaller, and form stars once neither step changes any.
    steps = cycle([_small_star, _large_star])
    stable_steps = 0
    while stable_steps < 2:
        new_edges = (
            next(steps)(edges)
            .groupBy("high", "low")
            .agg(F.bool_or("moved").alias("moved"))
        )
        materialized, metrics = materialize_with_metrics(
            new_edges, moves=F.count_if("moved")
        )
        edges = materialized.drop("moved")
        stable_steps = 0 if metrics["moves"] else stable_steps + 1
    return edges.toDF(node_col, "leader")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, {"low": min_neighbours}, ["high"]).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    moved = F.col("low") != F.col("least")
    return lookup(edges, {"high": _min_neighbours(edges)}, ["low"]).select(
        F.when(moved, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        moved.alias("moved"),
    )
