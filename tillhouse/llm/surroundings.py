"""Find occurrences of a seed that are surrounded by similar passages.

Each occurrence is represented by its left and right contexts (see ``sides``): word hashes read
outwards through the seed, zero-padded beyond the text. A passage spans the seed and some words on
each side. As in ``chaining.align_chain``, it ends in an anchor: a short run of matching words.

Sources are processed in order, 64 at a time as a bitmask. Two prefilters with no false negatives
avoid nearly all alignments: anchors must be far enough apart, with few missing words between them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import hash_rows, parent_indices, run_offsets

_BITS = 64
_PAIRS_PER_BATCH = 2048

# Added per word to absorb rounding error and break ties in favor of the farther anchor.
_FLOAT64_TOLERANCE = 1e-9

# Bounds are computed in single precision, so they are loosened by this fraction of an edit.
_FLOAT32_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SeedContexts:
    min_words: int
    min_similarity: float
    seed_words: int

    @property
    def reach(self) -> int:
        """Context words on each side of the seed. Longer passages are built from multiple seeds."""
        return 2 * self.min_words

    @property
    def _needed(self) -> int:
        return self.min_words - self.seed_words

    @property
    def _end_words(self) -> int:
        """Anchor length: enough matching words to offset one edit, capped at the seed length."""
        matches_per_edit = ceil(1 / (1 - self.min_similarity + _FLOAT64_TOLERANCE)) - 1
        return max(min(matches_per_edit, self.seed_words), 1)

    def sides(
        self, words: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the contexts of the seeds at ``positions``, shaped (step, side, occurrence)."""
        steps = np.arange(self.seed_words + self.reach)
        steps = np.stack([self.seed_words - 1 - steps, steps], 1)
        indices = offsets[:-1] + positions + steps[..., None]
        in_bounds = (indices >= offsets[:-1]) & (indices < offsets[1:])
        return np.maximum(words, 1).take(indices, mode="clip") * in_bounds

    def passages(
        self, contexts: np.ndarray, group_offsets: np.ndarray, source_counts: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (target, source, words before the seed, words after the seed, similarity).

        ``group_offsets`` delimits each seed's occurrences. ``source_counts`` gives, per occurrence,
        how many leading group members are eligible sources. Passages adding no words are skipped.
        """
        group_starts = group_offsets[parent_indices(group_offsets)]
        covered = np.full(contexts.shape[1:], -1)
        for targets, sources, bounds in self._candidates(
            contexts, group_starts, source_counts, covered
        ):
            # The first candidate usually covers everything, so the rest can skip alignment.
            is_first = np.diff(targets, prepend=-1) != 0
            for is_selected in (is_first, ~is_first):
                can_extend = (bounds > covered[:, targets]).any(0)
                for batch in _batch_pairs(np.flatnonzero(is_selected & can_extend)):
                    target_words = contexts.take(targets[batch], 2)
                    source_words = contexts.take(sources[batch], 2)
                    for pair, left_len, right_len, similarity in self._aligned(
                        target_words, source_words
                    ):
                        extent = covered[:, targets[batch[pair]]]
                        if left_len > extent[0] or right_len > extent[1]:
                            np.maximum(extent, (left_len, right_len), out=extent)
                            yield targets[batch[pair]], sources[
                                batch[pair]
                            ], left_len, right_len, similarity

    def _candidates(
        self,
        contexts: np.ndarray,
        group_starts: np.ndarray,
        source_counts: np.ndarray,
        covered: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the pairs that pass both prefilters, with an upper bound on each side's length."""
        ranks = np.arange(len(group_starts)) - group_starts
        word_ids = _assign_ngram_ids(contexts[self.seed_words - 1 :], group_starts, 1)
        anchor_ids = _assign_ngram_ids(
            contexts[self.seed_words - self._end_words :], group_starts, self._end_words
        )
        for start in range(0, source_counts.max(), _BITS):
            targets = np.flatnonzero(source_counts > start)
            sources = np.flatnonzero((ranks >= start) & (ranks < start + _BITS))
            source_bits = np.uint64(1) << (ranks[sources] - start).astype(np.uint64)
            has_anchor = _source_bitmasks(anchor_ids, sources, source_bits, targets)

            suffix_masks = _accumulate(np.bitwise_or, has_anchor[::-1])[::-1]
            side_masks = suffix_masks[: self._needed + 1]
            candidate_masks = np.bitwise_or.reduce(
                side_masks[:, 0] & side_masks[::-1, 1]
            )
            candidate_masks &= ~np.uint64(0) >> (
                start + _BITS - source_counts[targets]
            ).clip(0).astype(np.uint64)
            first_uncovered = covered[None, :, targets] + 1
            extension_masks = np.take_along_axis(
                suffix_masks, first_uncovered.clip(max=self.reach), 0
            )
            candidate_masks &= np.bitwise_or.reduce(
                extension_masks * (first_uncovered <= self.reach), (0, 1)
            )
            if not len(rows := np.flatnonzero(candidate_masks)):
                continue

            targets, has_anchor = targets[rows], has_anchor.take(rows, 2)
            has_word = _source_bitmasks(word_ids, sources, source_bits, targets)
            pairs = np.unpackbits(
                candidate_masks[rows].astype("<u8").view(np.uint8), bitorder="little"
            )
            pairs = np.flatnonzero(pairs)
            bounds = np.hstack(
                [
                    self._bounds(has_word, has_anchor, batch)
                    for batch in _batch_pairs(pairs)
                ]
            )
            targets = targets[pairs // _BITS]
            yield targets, group_starts[targets] + start + pairs % _BITS, bounds

    def _bounds(
        self, has_word: np.ndarray, has_anchor: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Bound each side's length, counting only missing words as edits; -1 if no passage fits."""
        bit_mask = (1 << pairs % 8).astype(np.uint8)
        no_word, no_anchor = (
            masks.astype("<u8", copy=False).view(np.uint8).take(pairs // 8, 2)
            & bit_mask
            == 0
            for masks in (has_word, has_anchor)
        )
        dtype = np.min_scalar_type(2 * self.reach + 1).type
        min_edits = _accumulate(np.add, no_word.astype(dtype)) + no_anchor * dtype(
            self.reach + 1
        )
        edit_budget = self._surplus(
            np.arange(self.reach + 1)[:, None, None], -_FLOAT32_TOLERANCE
        )
        surplus = edit_budget.astype(np.float32) - min_edits
        bounds = np.full((2, len(pairs)), -1)
        is_feasible = self._totals(surplus).max(0) >= 0
        surplus = surplus.compress(is_feasible, 2)
        totals = self._totals(np.stack([surplus, surplus[:, ::-1]], 2))
        bounds[:, is_feasible] = self.reach - (totals[::-1] >= 0).argmax(0)
        return bounds

    def _aligned(
        self, target_words: np.ndarray, source_words: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield the best passage for each pair that has one, in input order."""
        edits, source_lengths = self._edits(target_words, source_words)
        target_lengths = np.arange(self.reach + 1)[:, None, None]
        # Similarity is normalized by the longer text, so either length can satisfy the threshold.
        surplus = np.stack(
            [
                self._surplus(lengths, edits)
                for lengths in (target_lengths, source_lengths)
            ],
            2,
        )
        totals = self._totals(surplus)
        for pair in np.flatnonzero(totals.max((0, 1)) >= 0):
            left_len, length_basis = divmod(int(totals[..., pair].argmax()), 2)
            right_len = max(self._needed - left_len, 0)
            right_len += int(surplus[right_len:, 1, length_basis, pair].argmax())
            left = (left_len, 0, pair)
            right = (right_len, 1, pair)
            max_len = self.seed_words + max(
                left_len + right_len, source_lengths[left] + source_lengths[right]
            )
            yield pair, left_len, right_len, float(
                1 - (edits[left] + edits[right]) / max_len
            )

    def _edits(
        self, target_words: np.ndarray, source_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum edit distance to an anchor, and its source length, per target length.

        Runs Wagner-Fischer row by row. Each cell stores its distance minus its column index, which
        turns insertions into a running minimum. The distance is infinite where no anchor ends.
        """
        sentinel = self.reach + 1
        dtype = np.min_scalar_type(-sentinel - 1).type
        columns = np.arange(sentinel, dtype=dtype)[:, None, None]
        target_words = target_words[self.seed_words - 1 :]
        source_words = source_words[self.seed_words - 1 :]
        row = np.zeros(target_words.shape, dtype)
        matches_needed = np.full(target_words.shape, self._end_words, dtype)
        edits, source_lengths = np.zeros((2, *target_words.shape))
        matches_needed[0] = 0
        for length in range(1, sentinel):
            is_match = (
                (source_words[1:] == target_words[length]) & (target_words[length] != 0)
            ).view(np.int8)
            row[1:] = np.minimum(row[:-1] - is_match, row[1:] + 1)
            row[0] = length
            for power in range(self.reach.bit_length()):
                row[1 << power :] = np.minimum(row[1 << power :], row[: -(1 << power)])
            matches_needed[1:] = (
                matches_needed[:-1] - 1 - self._end_words
            ) * is_match + self._end_words
            matches_needed[0] = self._end_words
            anchor_edits = np.maximum(
                row + columns, (matches_needed > 0).view(np.int8) * dtype(sentinel)
            )
            edits[length] = min_edits = anchor_edits.min(0)
            source_lengths[length] = (
                (anchor_edits == min_edits).view(np.int8) * columns
            ).max(0)
        return np.where(edits < sentinel, edits, np.inf), source_lengths

    def _surplus(
        self, lengths: np.ndarray | int, edits: np.ndarray | float
    ) -> np.ndarray:
        """Return the remaining edit budget for the given lengths."""
        return (1 - self.min_similarity + _FLOAT64_TOLERANCE) * lengths - edits

    def _totals(self, surplus: np.ndarray) -> np.ndarray:
        """Return the best surplus per left length among passages of at least ``min_words``."""
        suffix_max = _accumulate(np.maximum, surplus[::-1, 1])[::-1]
        min_right_lengths = (self._needed - np.arange(len(surplus))).clip(0)
        return (
            surplus[:, 0]
            + suffix_max[min_right_lengths]
            + self._surplus(self.seed_words, 0)
        )


def _assign_ngram_ids(
    contexts: np.ndarray, group_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Dictionary-encode the n-grams, scoped by group and side. Padding beyond the text gets 0."""
    num_ngrams = len(contexts) - ngram_size + 1
    columns = [
        contexts[shift : shift + num_ngrams].ravel() for shift in range(ngram_size)
    ]
    scopes = np.concatenate([2 * group_ids, 2 * group_ids + 1]).astype(np.uint32)
    ngram_ids = (
        pa.array(hash_rows([np.tile(scopes, num_ngrams), *columns]))
        .dictionary_encode()
        .indices
    )
    return ((np.asarray(ngram_ids) + 1) * (columns[-1] != 0)).reshape(num_ngrams, 2, -1)


def _source_bitmasks(
    ngram_ids: np.ndarray,
    sources: np.ndarray,
    source_bits: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return, for each target n-gram, a bitmask of the sources that contain it."""
    masks = np.zeros(ngram_ids.max() + 1, np.uint64)
    source_ngrams = ngram_ids.take(sources, 2)
    np.bitwise_or.at(
        masks,
        source_ngrams.ravel(),
        np.broadcast_to(source_bits, source_ngrams.shape).ravel(),
    )
    masks[0] = 0
    return masks[ngram_ids.take(targets, 2)]


def _accumulate(operation: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Equivalent to ``operation.accumulate``, but several times faster on long rows."""
    values = values.copy()
    for row in range(1, len(values)):
        operation(values[row - 1], values[row], out=values[row])
    return values


def _batch_pairs(pairs: np.ndarray) -> Iterator[np.ndarray]:
    return (
        pairs[start : start + _PAIRS_PER_BATCH]
        for start in range(0, len(pairs), _PAIRS_PER_BATCH)
    )
