"""Two feature views of a document, and a calibrated linear classifier for each.

The content view uses word-level features: term presence, word shapes and repetition. The page
view uses no word-level features, only metadata (source, language and size) and byte-level
statistics: line length, character class frequencies and compressibility.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tillhouse.llm.arrays import (
    from_blobs,
    hash_rows,
    lengths_to_offsets,
    parent_indices,
    reduce_lists,
    run_offsets,
    to_blobs,
)
from tillhouse.llm.words import SplitTexts, hash_strings

VIEWS = ("content", "page")

# ``family`` is a MinHash, so duplicates and near-duplicates usually have the same value.
FEATURE_SCHEMA = "family bigint, terms binary, content binary, page binary"

# Word shape patterns: all caps, capitalised, contains a symbol, contains a digit, has no letters,
# ends a sentence, has consecutive punctuation, and very long.
_WORD_SHAPES = (
    r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    r"^\p{Lu}",
    r"[#*$%&|<>{}~^=]",
    r"[0-9]",
    r"^\PL*$",
    r"[.?!]$",
    r"[[:punct:]]{2}",
    r"^.{24}",
)

# Character classes: uppercase letters, digits, punctuation, spaces and line breaks.
_BYTE_KINDS = (string.ascii_uppercase, string.digits, string.punctuation, " \t", "\n")

_SOURCE_SLOTS, _LANGUAGE_SLOTS = 32, 8

# Smoothing term for ratio denominators, so that very short texts do not get extreme values.
_SHARE_PRIOR = 8

# Feature selection for the content view: maximum number of terms and minimum chi-squared score.
_MOST_TERMS, _LEAST_DEPENDENCE = 200, 24.0

_RIDGE = 0.3
_CALIBRATION_RIDGE = 4.0
_NEWTON_STEPS = 30
_ROWS_PER_BATCH = 500


def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the ``FEATURE_SCHEMA`` columns from ``text``, ``source``, ``lang``, ``n_chars``."""
    texts = batch["text"].fill_null("")
    tokenized = SplitTexts.of(texts)
    vocabulary, word_indices = tokenized.distinct()
    offsets = tokenized.offsets
    lengths = tokenized.lengths
    normalized = pc.ascii_trim(pc.utf8_lower(vocabulary), string.punctuation)
    terms = (hash_strings(normalized) >> np.uint64(32))[word_indices]
    prev_terms = np.roll(terms, 1)
    prev_terms[offsets[:-1][lengths > 0]] = 0
    bigrams = hash_rows([prev_terms, terms])

    term_sets, term_offsets = _distinct_per_text(terms, offsets)
    _, bigram_offsets = _distinct_per_text(bigrams >> np.uint64(32), offsets)
    shape_masks = (
        np.asarray(pc.match_substring_regex(vocabulary, shape))
        for shape in _WORD_SHAPES
    )
    counts = [
        *(
            reduce_lists(np.add, has_shape[word_indices], offsets)
            for has_shape in shape_masks
        ),
        reduce_lists(np.add, terms == prev_terms, offsets),
        lengths - np.diff(term_offsets),
        lengths - np.diff(bigram_offsets),
    ]
    return pa.record_batch(
        {
            "family": reduce_lists(np.minimum, bigrams, offsets).view(np.int64),
            "terms": to_blobs(term_sets, term_offsets),
            "content": _rows_as_blobs(
                np.stack(counts, 1) / (lengths[:, None] + _SHARE_PRIOR)
            ),
            "page": _rows_as_blobs(_page_features(batch, texts)),
        }
    )


@dataclass(frozen=True)
class ViewClassifier:
    """Logistic regression on one view, with a slope and intercept that calibrate its log-odds."""

    view: str
    terms: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    calibration: tuple[float, float] = (1.0, 0.0)

    @classmethod
    def fit(
        cls,
        view: str,
        examples: pa.Table,
        labels: np.ndarray,
        sample_weight: np.ndarray,
    ) -> "ViewClassifier":
        dense_features = _blobs_to_matrix(examples[view])
        terms = np.zeros(0, np.uint32)
        if view == "content":
            terms = _select_informative_terms(examples["terms"], labels, sample_weight)
        unfitted = cls(
            view, terms, dense_features.mean(axis=0), dense_features.std(axis=0) + 0.05
        )
        design = unfitted._design(examples)
        weights = _fit_logistic_regression(
            design, labels, sample_weight, np.zeros(design.shape[1]), _RIDGE
        )
        return replace(unfitted, weights=weights)

    def calibrated(
        self, examples: pa.Table, labels: np.ndarray, sample_weight: np.ndarray
    ) -> "ViewClassifier":
        """Calibrate with Platt scaling on held-out examples. A small sample has little effect."""
        design = np.stack([self.log_odds(examples), np.ones(len(labels))], 1)
        params = _fit_logistic_regression(
            design, labels, sample_weight, np.array([1.0, 0.0]), _CALIBRATION_RIDGE
        )
        return replace(self, calibration=tuple(params))

    def log_odds(self, features: pa.Table | pa.RecordBatch) -> np.ndarray:
        if not len(features):
            return np.zeros(0)
        slope, intercept = self.calibration
        return slope * (self._design(features) @ self.weights) + intercept

    def _design(self, features: pa.Table | pa.RecordBatch) -> np.ndarray:
        scaled = (_blobs_to_matrix(features[self.view]) - self.centre) / self.spread
        design = np.pad(scaled.astype(np.float64), ((0, 0), (1, len(self.terms))))
        design[:, 0] = 1
        for start in range(0, len(features) if len(self.terms) else 0, _ROWS_PER_BATCH):
            rows, columns = _find_term_occurrences(
                features["terms"].slice(start, _ROWS_PER_BATCH), self.terms
            )
            design[start + rows, 1 + scaled.shape[1] + columns] = 1
        return design


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with an overflow-safe sigmoid."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _page_features(batch: pa.RecordBatch, texts: pa.Array) -> np.ndarray:
    pages = texts.cast(pa.large_binary()).to_pylist()
    compressor = zstandard.ZstdCompressor(level=-1)
    sizes = np.array([(len(page), len(compressor.compress(page))) for page in pages])
    histograms = np.stack(
        [np.bincount(np.frombuffer(page, "u1"), minlength=256) for page in pages]
    )
    char_counts = np.stack(
        [histograms[:, list(chars.encode())].sum(axis=1) for chars in _BYTE_KINDS], 1
    )
    n_chars = np.maximum(np.asarray(batch["n_chars"].fill_null(0)), 0)
    smoothed_size = sizes[:, :1] + 8 * _SHARE_PRIOR
    return np.column_stack(
        [
            np.log1p(n_chars),
            np.log1p(sizes[:, 0] / (char_counts[:, -1] + 1)),
            np.maximum(sizes[:, :1] - sizes[:, 1:], 0) / smoothed_size,
            char_counts / smoothed_size,
            _one_hot(batch["source"], _SOURCE_SLOTS),
            _one_hot(batch["lang"], _LANGUAGE_SLOTS),
        ]
    )


def _one_hot(values: pa.Array, num_buckets: int) -> np.ndarray:
    return np.eye(num_buckets)[hash_strings(values.fill_null("")) % num_buckets]


def _distinct_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 32-bit values of each text, and their offsets."""
    keyed = np.sort(parent_indices(offsets).view(np.uint64) << np.uint64(32) | values)
    boundaries = run_offsets(keyed)
    return keyed[boundaries[:-1]].astype(np.uint32), np.searchsorted(
        boundaries, offsets
    )


def _rows_as_blobs(matrix: np.ndarray) -> pa.Array:
    return to_blobs(
        matrix.astype(np.float32).ravel(),
        lengths_to_offsets([matrix.shape[1]] * len(matrix)),
    )


def _blobs_to_matrix(blobs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_blobs(blobs, np.float32)[0].reshape(len(blobs), -1)


def _find_term_occurrences(
    blobs: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and term indices of all occurrences of ``terms``."""
    values, offsets = from_blobs(blobs, np.uint32)
    columns = np.asarray(pc.index_in(values, pa.array(terms)).fill_null(-1))
    matches = np.flatnonzero(columns >= 0)
    return np.searchsorted(offsets, matches, "right") - 1, columns[matches]


def _select_informative_terms(
    blobs: pa.ChunkedArray, labels: np.ndarray, sample_weight: np.ndarray
) -> np.ndarray:
    chunks = [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, len(blobs), _ROWS_PER_BATCH)
    ]
    values = np.concatenate(
        [from_blobs(blobs[chunk], np.uint32)[0] for chunk in chunks]
    )
    values.sort()
    # Drop terms that occur in only one or two texts (most terms): too rare to be significant.
    terms = np.unique(values[2:][values[2:] == values[:-2]])
    doc_freq, positive_freq = np.zeros((2, len(terms)))
    for chunk in chunks:
        rows, columns = _find_term_occurrences(blobs[chunk], terms)
        np.add.at(doc_freq, columns, sample_weight[chunk][rows])
        np.add.at(positive_freq, columns, (sample_weight * labels)[chunk][rows])
    base_rate = np.average(labels, weights=sample_weight)
    variance = (
        doc_freq * (1 - doc_freq / sample_weight.sum()) * base_rate * (1 - base_rate)
    )
    chi2 = np.maximum(np.abs(positive_freq - base_rate * doc_freq) - 0.5, 0) ** 2 / (
        variance + 1e-9
    )
    top_indices = np.lexsort([terms, -chi2])[:_MOST_TERMS]
    return terms[top_indices[chi2[top_indices] >= _LEAST_DEPENDENCE]]


def _fit_logistic_regression(
    design: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit weights by Newton's method with step halving, L2-regularised towards ``prior``."""

    def loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2.0 * labels) * (design @ weights))
        return sample_weight @ log_losses + ridge / 2 * ((weights - prior) ** 2).sum()

    weights = prior
    for _ in range(_NEWTON_STEPS):
        predicted = probability(design @ weights)
        gradient = design.T @ (sample_weight * (predicted - labels)) + ridge * (
            weights - prior
        )
        hessian = (design.T * (sample_weight * predicted * (1 - predicted))) @ design
        step = np.linalg.solve(hessian + ridge * np.eye(len(prior)), gradient)
        if gradient @ step < 1e-4:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
