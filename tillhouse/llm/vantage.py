"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a Hamming distance.

Each node partitions its points by distance to a vantage point. By the triangle inequality, these
distances differ by at most ``radius`` for two points within ``radius`` of each other. Extending the
inner partition past the boundary by ``radius`` therefore co-locates every such pair, so no
cross-partition comparisons are needed.

This overlap is the tree's overhead, and it shrinks with the radius. Fingerprints within r bits
differ by at most r // 2 bits in one of their halves, so one tree is built per half. A node falls
back to all 64 bits when its points are too similar in that half.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.components import contract_edges

ALL_BITS = (1 << 64) - 1
HALF_MASKS = (ALL_BITS >> 32, ALL_BITS ^ (ALL_BITS >> 32))

_CANDIDATES = 4
_LEAF_POINTS = 192
_DISTANCES_PER_BATCH = 1 << 21

# To justify its overlap, a split must leave at most this fraction of the pairwise comparisons.
_MAX_SPLIT_COST_RATIO = 0.9


@dataclass(frozen=True)
class Split:
    """A split by vantage distance: inner if ``<= boundary + radius``, outer if ``> boundary``."""

    vantage: int
    bits: int
    boundary: int
    radius: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = _hamming_distances(points, self.vantage, self.bits)
        return (
            points[distances <= self.boundary + self.radius],
            points[distances > self.boundary],
        )


def find_best_split(
    points: np.ndarray, half_mask: int, max_distance: int
) -> Split | None:
    """Return the split with the fewest comparisons, or None if the points are too dense."""
    for mask, radius in ((half_mask, max_distance // 2), (ALL_BITS, max_distance)):
        best_split = None
        best_cost = _MAX_SPLIT_COST_RATIO * len(points) ** 2
        for vantage in points[:: -(-len(points) // _CANDIDATES)].tolist():
            distances = _hamming_distances(points, vantage, mask)
            cumulative_counts = np.bincount(distances, minlength=65 + radius).cumsum()
            costs = (
                cumulative_counts[radius:] ** 2
                + (len(points) - cumulative_counts[:65]) ** 2
            )
            if costs.min() < best_cost:
                best_split = Split(vantage, mask, int(costs.argmin()), radius)
                best_cost = costs.min()
        if best_split:
            return best_split
    return None


class ShardTree:
    """The top levels of a tree, fitted to a sample. Its leaves are the shards that tasks search.

    The sample affects only shard balance: every matching pair is co-located in at least one shard.
    """

    def __init__(
        self, sample: np.ndarray, half_mask: int, max_distance: int, leaf_points: int
    ) -> None:
        # Maps each internal node to its split and the id of the first of its two children.
        self._nodes: dict[int, tuple[Split, int]] = {}
        self.sampled: dict[int, int] = {}
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            if len(points) > leaf_points and (
                split := find_best_split(points, half_mask, max_distance)
            ):
                first_child = 2 * len(self._nodes) + 1
                self._nodes[node] = split, first_child
                stack.extend(enumerate(split.sides(points), first_child))
            else:
                self.sampled[node] = len(points)

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Route points down the tree and yield (leaf id, points) for each non-empty leaf."""
        stack = [(0, points)]
        while stack:
            node, points = stack.pop()
            if not len(points):
                continue
            if node in self._nodes:
                split, first_child = self._nodes[node]
                stack.extend(enumerate(split.sides(points), first_child))
            else:
                yield node, points


def find_star_edges(
    points: np.ndarray, half_mask: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a shard's subtree and return the matches in its leaves, contracted to star graphs."""
    star_edges = [(points[:0], points[:0])]
    stack = [points]
    while stack:
        points = stack.pop()
        if len(points) > _LEAF_POINTS and (
            split := find_best_split(points, half_mask, max_distance)
        ):
            stack.extend(split.sides(points))
        elif len(points) > 1:
            star_edges.append(_compare_leaf(points, max_distance))
    return contract_edges(*map(np.concatenate, zip(*star_edges)))


def _compare_leaf(
    points: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    nodes = parents = points[:0]
    batch_size = max(1, _DISTANCES_PER_BATCH // len(points))
    for start in range(0, len(points), batch_size):
        remaining = points[start:]
        rows, columns = np.nonzero(
            np.bitwise_count(remaining[:batch_size, None] ^ remaining) <= max_distance
        )
        if (in_upper_triangle := rows < columns).any():
            nodes, parents = contract_edges(
                np.append(nodes, remaining[rows[in_upper_triangle]]),
                np.append(parents, remaining[columns[in_upper_triangle]]),
            )
    return nodes, parents


def _hamming_distances(points: np.ndarray, vantage: int, mask: int) -> np.ndarray:
    return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(mask))
