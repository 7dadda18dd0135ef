"""Find the passages shared by two texts by chaining and then aligning their seed matches.

Chaining uses the sparse dynamic programming of Abouelhoda and Ohlebusch, "Chaining algorithms for
multiple genome comparison" (2005). Gaps and ends are aligned along furthest-reaching diagonals
(Ukkonen, 1985). Texts are sequences of word hashes, and positions are 0-based word offsets.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np

# Penalty for each word that a chain skips in either text. A matched word scores 1.
GAP_COST = 0.05

# Stop extending an alignment after this many additional edits without improvement.
_PATIENCE = 4

_FLOAT_TOLERANCE = 1e-9


class Anchor(NamedTuple):
    """Seed matches on one diagonal, spanning ``length`` words from ``start`` and ``source_start``."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    start: int
    end: int
    similarity: float


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries in logarithmic time."""

    def __init__(self, places: int) -> None:
        self._tree = [(-inf, -1)] * (places + 1)

    def put(self, index: int, entry: tuple[float, int]) -> None:
        """Insert ``entry`` at the 1-based ``index``."""
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], entry)
            index += index & -index

    def up_to(self, index: int) -> tuple[float, int]:
        best = self._tree[0]
        while index:
            best = max(best, self._tree[index])
            index -= index & -index
        return best


def compute_chain_scores(anchors: Sequence[Anchor]) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each anchor, and its predecessor (-1 if none).

    A predecessor must end before the anchor starts in both texts. The gap cost separates into one
    term per anchor, so finding the best predecessor is a prefix maximum query.
    """
    source_ends = sorted(anchor.source_end for anchor in anchors)
    tree = MaxFenwickTree(len(anchors))
    pending = sorted(range(len(anchors)), key=lambda i: -anchors[i].end)
    scores = [0.0] * len(anchors)
    predecessors = [-1] * len(anchors)
    for i in sorted(range(len(anchors)), key=anchors.__getitem__):
        anchor = anchors[i]
        while anchors[pending[-1]].end <= anchor.start:
            candidate = anchors[j := pending.pop()]
            priority = scores[j] + GAP_COST * (candidate.end + candidate.source_end)
            tree.put(bisect_right(source_ends, candidate.source_end), (priority, j))
        priority, j = tree.up_to(bisect_right(source_ends, anchor.source_start))
        gain = priority - GAP_COST * (anchor.start + anchor.source_start)
        scores[i], predecessors[i] = anchor.length + max(gain, 0), j if gain > 0 else -1
    return scores, predecessors


def find_chains(anchors: Sequence[Anchor], max_gap: int) -> Iterator[list[Anchor]]:
    """Group anchors into collinear chains, best first, splitting at gaps over ``max_gap``."""
    scores, predecessors = compute_chain_scores(anchors)
    unused = set(range(len(anchors)))
    for i in sorted(unused, key=lambda i: -scores[i]):
        chain: list[Anchor] = []
        while i in unused and (
            not chain or _anchor_gap(anchors[i], chain[-1]) <= max_gap
        ):
            unused.remove(i)
            chain.append(anchors[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def align_chain(
    words: np.ndarray,
    source: np.ndarray,
    chain: Sequence[Anchor],
    min_words: int,
    min_similarity: float,
) -> Iterator[Passage]:
    """Yield the passages along a chain that meet the length and similarity thresholds.

    Similarity is 1 - (word edits / length of the longer span). A chain below ``min_similarity`` is
    split at the gap with the most edits, and each part is retried separately.
    """
    anchor_edits = [
        int(
            (
                words[anchor.start : anchor.end]
                != source[anchor.source_start : anchor.source_end]
            ).sum()
        )
        for anchor in chain
    ]
    gap_edits = [
        edit_distance(
            words[left.end : right.start], source[left.source_end : right.source_start]
        )
        for left, right in pairwise(chain)
    ]
    pending = [(0, len(chain))]
    max_extension = 2 * min_words
    while pending:
        low, high = pending.pop()
        first, last = chain[low], chain[high - 1]
        left_ext, source_left_ext, left_edits = _extend_alignment(
            words[: first.start][::-1][:max_extension],
            source[: first.source_start][::-1][:max_extension],
            min_similarity,
        )
        right_ext, source_right_ext, right_edits = _extend_alignment(
            words[last.end :][:max_extension],
            source[last.source_end :][:max_extension],
            min_similarity,
        )
        start = first.start - left_ext
        end = last.end + right_ext
        max_len = max(
            end - start,
            last.source_end + source_right_ext - first.source_start + source_left_ext,
        )
        edits = (
            left_edits
            + sum(anchor_edits[low:high])
            + sum(gap_edits[low : high - 1])
            + right_edits
        )
        if 1 - edits / max_len >= min_similarity - _FLOAT_TOLERANCE:
            if end - start >= min_words:
                yield Passage(start, end, 1 - edits / max_len)
        elif high - low > 1:
            split_idx = max(range(low, high - 1), key=gap_edits.__getitem__) + 1
            pending += (low, split_idx), (split_idx, high)


def edit_distance(seq_a: np.ndarray, seq_b: np.ndarray) -> int:
    """Return the Levenshtein distance between two sequences."""
    fronts = enumerate(_wavefronts(seq_a.tolist(), seq_b.tolist()))
    return next(
        edits
        for edits, front in fronts
        if front.get(len(seq_b) - len(seq_a)) == len(seq_a)
    )


def _anchor_gap(left: Anchor, right: Anchor) -> int:
    return max(right.start - left.end, right.source_start - left.source_end)


def _extend_alignment(
    seq_a: np.ndarray, seq_b: np.ndarray, min_similarity: float
) -> tuple[int, int, int]:
    """Align two prefixes while they stay similar, and return both lengths and the edit count."""
    best, best_score = (0, 0, 0), 0.0
    for edits, front in enumerate(_wavefronts(seq_a.tolist(), seq_b.tolist())):
        for diagonal, length in front.items():
            score = (1 - min_similarity) * min(length, length + diagonal) - edits
            if score >= best_score - _FLOAT_TOLERANCE:
                best = (length, length + diagonal, edits)
                best_score = score
        if edits - best[2] >= _PATIENCE:
            return best


def _wavefronts(seq_a: list[int], seq_b: list[int]) -> Iterator[dict[int, int]]:
    """Yield the furthest offset in ``seq_a`` reached on each diagonal with 0, 1, 2, ... edits."""
    starts, ends = {0: 0}, (len(seq_a), len(seq_b))
    while True:
        front = {}
        for diagonal, i in starts.items():
            limit = min(ends[0], ends[1] - diagonal)
            i = min(i, limit)
            while i < limit and seq_a[i] == seq_b[i + diagonal]:
                i += 1
            front[diagonal] = i
        yield front
        starts = {
            d: max(front.get(d - 1, -1), front.get(d, -1) + 1, front.get(d + 1, -1) + 1)
            for d in range(
                max(min(front) - 1, -ends[0]), min(max(front) + 1, ends[1]) + 1
            )
        }
