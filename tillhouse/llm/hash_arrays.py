"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as memory-mapped arrays.

A table has one file per shard, with hashes sorted in ascending order. The top bits of a hash are
not stored. Instead, they index a directory of bucket offsets, which also narrows each search to a
single bucket. Identical rows of counts are deduplicated by dictionary encoding.

With 32 stored bits, the false positive rate is one or two per billion lookups, regardless of table
size. With 64, the full hash is compared.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import hash_rows, downcast_unsigned, lengths_to_offsets

# The directory has one bucket for every four to eight hashes.
_SLACK_BITS = 3
_HEADER_BYTES = 512


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Assign each hash to a shard by its low bits, so the top bits stay uniformly distributed."""
    return downcast_unsigned(
        (hashes & np.uint64(0xFFFFFF)) * np.uint64(shards) >> np.uint64(24)
    )


def write_shard(
    output: pa.NativeFile,
    hashes: np.ndarray,
    columns: Sequence[np.ndarray],
    stored_bits: int,
) -> None:
    """Write hashes and their unsigned value columns. The hashes must be in ascending order."""
    top_bits = max(1, len(hashes).bit_length() - _SLACK_BITS)
    buckets, remainders = _split_hashes(
        hashes, top_bits, np.dtype(f"<u{stored_bits // 8}")
    )
    codes = np.asarray(pa.array(hash_rows(columns)).dictionary_encode().indices)
    unique_row_idx = np.zeros(codes.max(initial=-1) + 1, np.int64)
    unique_row_idx[codes] = np.arange(len(codes))
    # Row zero is the default for missing hashes, and a trailing sentinel keeps searches in bounds.
    arrays = [
        downcast_unsigned(
            lengths_to_offsets(np.bincount(buckets, minlength=1 << top_bits))
        ),
        np.append(remainders, remainders.dtype.type(0)),
        downcast_unsigned(np.append(codes + 1, 0)),
        *(
            downcast_unsigned(np.insert(column[unique_row_idx], 0, 0))
            for column in columns
        ),
    ]
    header = json.dumps([(array.dtype.str, len(array)) for array in arrays])
    output.write(header.encode().ljust(_HEADER_BYTES))
    for array in arrays:
        output.write(array.tobytes() + bytes(-array.nbytes % 8))


@dataclass(frozen=True)
class _Shard:
    directory: np.ndarray
    rests: np.ndarray
    codes: np.ndarray
    columns: Sequence[np.ndarray]

    @classmethod
    def mapped(cls, path: str) -> "_Shard":
        with pa.memory_map(path) as source:
            buffer = source.read_buffer()
        arrays, offset = [], _HEADER_BYTES
        for dtype, length in json.loads(buffer[:_HEADER_BYTES].to_pybytes()):
            arrays.append(np.frombuffer(buffer, dtype, length, offset))
            offset += arrays[-1].nbytes + -arrays[-1].nbytes % 8
        return cls(*arrays[:3], arrays[3:])

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        top_bits = (len(self.directory) - 1).bit_length() - 1
        buckets, targets = _split_hashes(hashes, top_bits, self.rests.dtype)
        positions = self.directory[buckets].astype(np.intp)
        ends = self.directory[buckets + 1]
        pending = np.flatnonzero((self.rests[positions] < targets) & (positions < ends))
        while len(pending):
            positions[pending] = next_positions = positions[pending] + 1
            pending = pending[
                (self.rests[next_positions] < targets[pending])
                & (next_positions < ends[pending])
            ]
        return self.codes[positions] * (
            (self.rests[positions] == targets) & (positions < ends)
        )


class MemoryMappedTable:
    """A lookup table backed by memory-mapped files. All processes on a host share their pages."""

    def __init__(self, paths: Sequence[str | None], width: int) -> None:
        """``paths`` has one file path per shard, or None for an empty shard."""
        self._shards = [path and _Shard.mapped(path) for path in paths]
        self._width = width

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the values as a ``(width, len(hashes))`` array, with zeros for missing hashes."""
        result = np.zeros((self._width, len(hashes)), np.int64)
        shard_ids = assign_shards(hashes, len(self._shards))
        order = np.argsort(shard_ids, kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(shard_ids, minlength=len(self._shards))
        )
        for shard, start, end in zip(self._shards, offsets, offsets[1:]):
            if shard and start < end:
                query_idx = order[start:end]
                row_idx = shard.rows(hashes[query_idx]).astype(np.intp)
                for result_column, column in zip(result, shard.columns):
                    result_column[query_idx] = column[row_idx]
        return result


def _split_hashes(
    hashes: np.ndarray, top_bits: int, remainder_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    remainders = (hashes << np.uint64(top_bits)) >> np.uint64(
        64 - 8 * remainder_dtype.itemsize
    )
    return (hashes >> np.uint64(64 - top_bits)).astype(np.intp), remainders.astype(
        remainder_dtype
    )
