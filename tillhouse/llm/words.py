"""Tokenization of text into words on ASCII whitespace. A null text has no words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, run_offsets
from tillhouse.operators.skew import estimate_size_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate bytes of text that a task processes at a time. A text is never split across blocks.
BLOCK_BYTES = 6 << 20

# Spark's default input partition size.
_PARTITION_BYTES = 128 << 20

# Memory budget per word. A lexicon caches fewer words if their average size exceeds it.
_BYTES_PER_WORD = 32

# The seed used by Spark's built-in ``xxhash64``.
_SEED = 42


def words(text: Column) -> Column:
    """Split a text into an array of words."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.size(words(text)).cast("long")


def coalesce_small_partitions(docs: DataFrame) -> DataFrame:
    """Coalesce small partitions up to the default size, without going below one per core.

    Larger partitions amortise work that is done once per distinct word in a partition.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.coalesce(
        min(max(cores, estimate_size_bytes(docs) // _PARTITION_BYTES + 1), 2**31 - 1)
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``block_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            np.asarray(pc.binary_length(batch["text"]).fill_null(0))
        )
        num_blocks = max(1, round(byte_offsets[-1] / block_bytes))
        boundaries = run_offsets(
            byte_offsets[:-1] * num_blocks // (byte_offsets[-1] + 1)
        )
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch[start:end]
    release_memory()


def release_memory() -> None:
    """Return unused Arrow memory to the OS, so a reused worker does not carry it between tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes, using Spark's seed."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(_SEED)), np.uint64, len(encoded)
    )


@dataclass(frozen=True)
class SplitTexts:
    """Tokenized texts, stored as a flat array of words with per-text offsets."""

    words: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "SplitTexts":
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        # Leading or trailing whitespace produces an empty token.
        empty_indices = np.flatnonzero(np.asarray(pc.binary_length(tokens)) == 0)
        offsets = lengths_to_offsets(np.asarray(pc.list_value_length(token_lists)))
        if len(empty_indices):
            tokens = tokens.filter(pc.not_equal(tokens, ""))
        return cls(tokens, offsets - np.searchsorted(empty_indices, offsets))

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = self.words.dictionary_encode()
        return encoded.dictionary, np.asarray(encoded.indices)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        vocabulary, word_indices = self.distinct()
        return hash_strings(vocabulary)[word_indices]


class Lexicon:
    """Assigns sequential IDs to distinct words, so that each is processed only once.

    To bound memory, it is cleared once it exceeds ``capacity`` words, and IDs restart from zero.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self._known: list[pa.Array] = []

    def number(self, words: pa.Array) -> tuple[np.ndarray, int, pa.Array]:
        """Return the ID of each word, the first newly assigned ID, and the new words."""
        cache_size = sum(
            max(len(chunk), chunk.nbytes / _BYTES_PER_WORD) for chunk in self._known
        )
        if cache_size > self.capacity:
            self._known = []
        encoded = words.dictionary_encode()
        known = pa.chunked_array(self._known, words.type)
        # Probe the batch's dictionary with the larger known set to keep the hash table small.
        indices = np.asarray(pc.index_in(known, encoded.dictionary).fill_null(-1))
        word_ids = np.full(len(encoded.dictionary), -1, np.int32)
        matched_ids = np.flatnonzero(indices >= 0)
        word_ids[indices[matched_ids]] = matched_ids
        new_indices = np.flatnonzero(word_ids < 0)
        word_ids[new_indices] = np.arange(len(known), len(known) + len(new_indices))
        self._known.append(encoded.dictionary.take(new_indices))
        return word_ids[np.asarray(encoded.indices)], len(known), self._known[-1]
