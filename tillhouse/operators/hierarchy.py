"""Resolve ancestors in a parent-child table of any depth, tolerating cycles and missing parents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.operators.skew import is_broadcastable
from tillhouse.storage.scratch import materialize_with_metrics

# Joins per iteration when the table is small enough to broadcast, since those need no shuffle.
_BROADCAST_HOPS = 7


def build_ancestor_chains(
    nodes: DataFrame, node_col: str, parent_col: str
) -> DataFrame:
    """Return each node with its ``chain``: its own row, then its ancestors' rows, without repeats.

    A chain ends at a root, before a missing parent, or after traversing a cycle once. Each
    iteration appends the known chain of the next ancestor, which at least doubles the depth
    covered, so the number of iterations is logarithmic in the depth.
    """
    chains = nodes.select(node_col, F.array(F.struct(*nodes.columns)).alias("chain"))
    max_length = depth_covered = 1
    while max_length == depth_covered:
        known_chains = chains.toDF("_next", "_onward")
        hops = _BROADCAST_HOPS if is_broadcastable(known_chains) else 1
        for _ in range(hops):
            chains = _extend_chains(chains, known_chains, node_col, parent_col)
        chains, metrics = materialize_with_metrics(
            chains, longest=F.max(F.size("chain"))
        )
        max_length = metrics["longest"]
        depth_covered = depth_covered * (hops + 1)
    return chains


def _extend_chains(
    chains: DataFrame, known_chains: DataFrame, node_col: str, parent_col: str
) -> DataFrame:
    with_next = chains.selectExpr("*", f"element_at(chain, -1).`{parent_col}` AS _next")
    concat_expr = "concat(chain, coalesce(_onward, array()))"
    # In a cycle, the first duplicate comes right after the last distinct node.
    dedup_expr = f"slice({concat_expr}, 1, size(array_distinct({concat_expr}.`{node_col}`))) AS chain"
    return lookup(with_next, {"_next": known_chains}, [node_col]).selectExpr(
        f"`{node_col}`", dedup_expr
    )
