"""Cluster near-duplicate pairs into connected components.

Each task contracts its edges into star graphs, so a cluster of n duplicates needs about n edges
regardless of density. The stars are then merged with the alternating algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014), contracting each partition as the small step.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.storage.scratch import materialize, materialize_with_metrics

EDGES_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 1_000_000


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges into stars, returning each non-root node and its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one edge per non-root ``node``, with its component's minimum node as ``parent``."""
    edges, metrics = materialize_with_metrics(edges, size=F.count("*"))
    while metrics["size"]:
        num_partitions = ceil(metrics["size"] / edges_per_task)
        stars = materialize(
            edges.repartition(num_partitions, "node").mapInArrow(
                _contract_partition, EDGES_SCHEMA
            )
        )
        parents = stars.groupBy("node").agg(
            F.min("parent").alias("above"), F.count("*").alias("n")
        )
        parents, parent_metrics = materialize_with_metrics(
            parents, forks=F.count_if(F.col("n") > 1)
        )
        grandparents = parents.select(F.col("node").alias("parent"), "above")
        joined_df, metrics = materialize_with_metrics(
            lookup(stars, {"parent": grandparents}, ["node"]),
            size=F.count("*"),
            jumps=F.count("above"),
        )
        if not parent_metrics["forks"] and not metrics["jumps"]:
            return stars
        edges = joined_df.select("node", F.coalesce("above", "parent").alias("parent"))
    return edges


def with_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``leader`` column holding the minimum ``first`` in each node's connected component.

    ``nodes`` must have one row per ``node`` and is read more than once.
    """
    node_roots = nodes.join(find_component_roots(edges), "node", "left")
    node_roots = materialize(
        node_roots.withColumn("parent", F.coalesce("parent", "node"))
    )
    children = node_roots.where(F.col("node") != F.col("parent"))
    child_mins = children.groupBy("parent").agg(F.min("first").alias("leader"))
    roots = child_mins.join(
        nodes.select(F.col("node").alias("parent"), "first"), "parent"
    )
    leaders = materialize(
        roots.select("parent", F.least("leader", "first").alias("leader"))
    )
    joined_df = lookup(node_roots, {"parent": leaders}, ["node"])
    return joined_df.withColumn("leader", F.coalesce("leader", "first")).drop("parent")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        stars = contract_edges(np.asarray(edges["node"]), np.asarray(edges["parent"]))
        yield pa.record_batch(list(stars), names=["node", "parent"])
