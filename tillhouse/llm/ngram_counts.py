"""N-gram counts for shuffling: pre-aggregated and serialized into one binary payload per shard.

A corpus has nearly as many distinct trigrams as words. Shuffling one row per trigram would move
many times the size of the text; in compressed payloads they take four to five bytes each.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from tillhouse.llm.arrays import hash_rows, downcast_unsigned, run_offsets
from tillhouse.llm.hash_arrays import assign_shards

SHARD_PAYLOAD_SCHEMA = "shard int, parcel binary"

# A task re-aggregates its buffer once it has received more than this many additional n-grams.
_UNSUMMED_NGRAMS = 2_000_000


@dataclass(frozen=True)
class NgramCounts:
    """Unsigned integer columns: one word id column per n-gram position, plus the count columns."""

    ids: Sequence[np.ndarray]
    counts: Sequence[np.ndarray]

    def __len__(self) -> int:
        return len(self.counts[0])

    @classmethod
    def joined(cls, parts: Sequence["NgramCounts"]) -> "NgramCounts":
        ids = [np.concatenate(column) for column in zip(*(part.ids for part in parts))]
        counts = [
            np.concatenate(column) for column in zip(*(part.counts for part in parts))
        ]
        return cls(ids, counts)

    @classmethod
    def received(cls, payloads: Iterable[bytes]) -> "NgramCounts":
        """Deserialize and sum one or more payloads. Memory scales with the distinct n-grams."""
        parts, pending_count = [], 0
        for payload in payloads:
            if pending_count > _UNSUMMED_NGRAMS:
                parts = [cls.joined(parts).summed()]
                pending_count = 0
            parts.append(cls._unpacked(payload))
            pending_count += len(parts[-1])
        return cls.joined(parts).summed()

    def summed(self) -> "NgramCounts":
        """Group by n-gram and sum the counts. The result is sorted by n-gram hash."""
        hashes = hash_rows(self.ids)
        order = np.argsort(hashes)
        offsets = run_offsets(hashes[order])
        first_rows = order[offsets[:-1]]
        last_positions = offsets[1:] - 1
        cumsums = (
            column[order].cumsum(dtype=np.int64)[last_positions]
            for column in self.counts
        )
        counts = [downcast_unsigned(np.diff(cumsum, prepend=0)) for cumsum in cumsums]
        return NgramCounts([column[first_rows] for column in self.ids], counts)

    def parcels(self, shards: int) -> pa.RecordBatch:
        """Hash-partition the n-grams and serialize them into one row per non-empty shard."""
        shard_ids = assign_shards(hash_rows(self.ids), shards)
        order = np.argsort(
            shard_ids.astype(np.uint64) << 32 | self.ids[0].astype(np.uint32)
        )
        columns = [
            downcast_unsigned(column)[order] for column in (*self.ids, *self.counts)
        ]
        shard_ids = shard_ids[order]
        offsets = run_offsets(shard_ids)
        compressor = zstandard.ZstdCompressor(level=1)
        # Delta-encode the sorted first id column and split into byte planes for better compression.
        deltas = np.diff(columns[0], prepend=columns[0][:1])
        deltas[offsets[:-1]] = columns[0][offsets[:-1]]
        columns[0] = deltas
        planes = np.concatenate(
            [c.view(np.uint8).reshape(-1, c.itemsize).T for c in columns]
        )
        header = bytes(
            [len(self.ids), len(columns), *(column.itemsize for column in columns)]
        )
        payloads = [
            header + _compress_planes(planes[:, i:j], compressor)
            for i, j in zip(offsets, offsets[1:])
        ]
        return pa.record_batch(
            {
                "shard": shard_ids[offsets[:-1]].astype(np.int32),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )

    @classmethod
    def _unpacked(cls, parcel: bytes) -> "NgramCounts":
        ngram_order = parcel[0]
        widths = parcel[2 : 2 + parcel[1]]
        decompressed = zstandard.decompress(parcel[2 + len(widths) :])
        planes = np.frombuffer(decompressed, np.uint8).reshape(sum(widths), -1)
        columns, offset = [], 0
        for width in widths:
            column = np.stack(planes[offset : offset + width], axis=1)
            columns.append(column.view(f"<u{width}").ravel())
            offset += width
        columns[0] = columns[0].cumsum(dtype=columns[0].dtype)
        return cls(columns[:ngram_order], columns[ngram_order:])


def _compress_planes(planes: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress into one zstd frame with a block per plane, so each is entropy-coded separately."""
    stream = compressor.compressobj(size=planes.size)
    chunks = []
    for plane in planes:
        chunks += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])
