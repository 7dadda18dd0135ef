"""The inverted multi-index of Babenko and Lempitsky (2012), for unit vectors.

Each half of a vector has its own codebook. A cell is a pair of codewords, so two small codebooks
form a fine grid: cell ``i * columns + j`` is in row i (first half) and column j (second half).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

_TRAINING_ITERATIONS = 12
_DISTANCES_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, codewords: int) -> "MultiIndex":
        """Train each half's codebook with k-means."""
        rng = np.random.default_rng(0)
        return cls(
            *(
                _train_codebook(half, codewords, rng)
                for half in np.array_split(sample, 2, 1)
            )
        )

    @property
    def columns(self) -> int:
        return len(self.second)

    @property
    def cells(self) -> int:
        return len(self.first) * self.columns

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every vector's next nearest cell at each step, using the multi-sequence algorithm.

        A cell's distance is the sum of its codewords' distances. With both lists sorted, the next
        cell is the first unvisited one of some row, so only that frontier is compared.
        """
        (rows, row_dists), (columns, column_dists) = map(
            _rank_codewords, self._halves(vectors), self._books
        )
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = row_dists + column_dists[:, :1]
        visited = np.zeros(row_dists.shape, np.intp)
        vector_idx = np.arange(len(vectors))
        for step in range(self.cells):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = visited[vector_idx, row]
            yield rows[vector_idx, row] * self.columns + columns[vector_idx, column]
            visited[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + column_dists[vector_idx, column + 1]
            )

    def nearest_cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return each vector's ``count`` nearest cells, starting with its home cell."""
        chunks = _split_into_chunks(vectors, max(map(len, self._books)))
        return np.vstack(
            [np.stack([*islice(self.traverse(chunk), count)], 1) for chunk in chunks]
        )

    def looks_into(self, home_cell: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """Return whether ``home_cell`` probes ``cell``. Each pair is probed in one direction only."""
        ring_size = self.cells | 1
        return (cell - home_cell) % ring_size <= ring_size // 2

    def probes_for(self, left: np.ndarray, right: np.ndarray, recall: float) -> int:
        """Return the number of probes needed to reach ``recall`` on the given vector pairs."""
        left_home, right_home = (
            self.nearest_cells(side, 1)[:, 0] for side in (left, right)
        )
        is_forward = self.looks_into(left_home, right_home)
        target_cells = np.where(is_forward, right_home, left_home)
        num_found = 0
        for probes, cells in enumerate(
            self.traverse(np.where(is_forward[:, None], left, right)), 1
        ):
            num_found += np.count_nonzero(cells == target_cells)
            if num_found >= recall * len(target_cells):
                return probes
        return self.cells

    @property
    def _books(self) -> tuple[np.ndarray, np.ndarray]:
        return self.first, self.second

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Split vectors in half after zero-padding or truncating them to the training dimension."""
        dim = self.first.shape[1] + self.second.shape[1]
        resized = np.pad(vectors, ((0, 0), (0, max(dim - vectors.shape[1], 0))))[
            :, :dim
        ]
        return np.array_split(resized, 2, 1)


def _train_codebook(
    points: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    codewords = rng.permutation(np.unique(points, axis=0))[:size]
    for _ in range(_TRAINING_ITERATIONS):
        chunks = _split_into_chunks(points, len(codewords))
        nearest = np.concatenate(
            [_distances(chunk, codewords).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(codewords)
        counts = np.bincount(nearest, minlength=len(codewords))
        np.add.at(sums, nearest, points)
        np.divide(sums, counts[:, None], out=codewords, where=counts[:, None] > 0)
    return codewords


def _distances(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (codewords**2).sum(axis=1) - 2 * points @ codewords.T


def _rank_codewords(
    points: np.ndarray, codewords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = _distances(points, codewords)
    order = distances.argsort(axis=1, kind="stable")
    return order, np.take_along_axis(distances, order, axis=1)


def _split_into_chunks(points: np.ndarray, codewords: int) -> list[np.ndarray]:
    return np.array_split(points, len(points) * codewords // _DISTANCES_PER_CHUNK + 1)
