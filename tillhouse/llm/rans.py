"""A static rANS (range asymmetric numeral systems) entropy coder for blocks of token ids.

Based on Duda, "Asymmetric numeral systems" (2013), interleaved as in Giesen, "Interleaved entropy
coders" (2014): id i of a block belongs to lane i mod ``lanes``, each lane has a 64-bit state, and
all lanes share one stream of 32-bit words, so a single vectorized operation advances them all.

Block layout (little-endian):

    header       "rANS", the CRC-32 of the rest of the block, the CRC-32 of the frequency table,
                 the id count, the lane count and the checkpoint interval in steps, 4 bytes each
    checkpoints  per checkpoint, its stream offset followed by the lane states, 8 bytes each
    stream       the 32-bit words, in the order the decoder reads them

Decoding can start at any checkpoint, and is vectorized across all the checkpoints it needs.
"""

import struct
from functools import cached_property
from zlib import crc32

import numpy as np

MAX_LANES = 2_048
CHECKPOINT_STEPS = 512

_MAGIC = b"rANS"
_PREFIX, _FIELDS = "<4sI", "<4I"
_PREFIX_BYTES, _HEADER_BYTES = 8, 24

# Between steps, renormalization keeps each state in [_STATE_LOWER_BOUND, 2 ** 63).
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlock(ValueError):
    """A block is damaged, or was written with another frequency table."""


class FrequencyTable:
    """Token id frequencies, quantized to sum to a power of two. All blocks share one table."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = np.asarray(frequencies, np.int64)
        self.checksum = crc32(self.frequencies.astype("<u4"))
        self._starts = self.frequencies.cumsum() - self.frequencies
        self._bits = int(self.frequencies.sum()).bit_length() - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Quantize counts to slots. Every id gets at least one, so any text can be encoded."""
        num_slots = 1 << (len(counts).bit_length() + 5)
        frequencies = 1 + (
            counts / max(counts.sum(), 1) * (num_slots - len(counts))
        ).astype(np.int64)
        frequencies[counts.argmax()] += num_slots - frequencies.sum()
        return cls(frequencies)

    def encode(
        self, ids: np.ndarray, checkpoint_steps: int = CHECKPOINT_STEPS
    ) -> bytes:
        """Encode ``ids`` as one block, in reverse order so that the decoder can read forwards."""
        lanes = int(np.clip(len(ids) // checkpoint_steps, 1, MAX_LANES))
        states = np.full(lanes, _STATE_LOWER_BOUND)
        words = [np.zeros(0, "<u4")]
        checkpoints = []
        words_written = 0
        for step in reversed(range(-(-len(ids) // lanes))):
            symbols = ids[step * lanes : (step + 1) * lanes].astype(np.intp)
            state = states[: len(symbols)]
            frequency = self.frequencies[symbols]
            renorm_lanes = np.flatnonzero(state >> (63 - self._bits) >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            words_written += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            state += (
                state // frequency * ((1 << self._bits) - frequency)
                + self._starts[symbols]
            )
            if step % checkpoint_steps == 0:
                checkpoints.append(np.append(words_written, states))
        checkpoint_table = np.array(checkpoints[::-1], "<i8").reshape(-1, lanes + 1)
        checkpoint_table[:, 0] = words_written - checkpoint_table[:, 0]
        header_fields = struct.pack(
            _FIELDS, self.checksum, len(ids), lanes, checkpoint_steps
        )
        body = b"".join([header_fields, checkpoint_table.tobytes(), *words[::-1]])
        return struct.pack(_PREFIX, _MAGIC, crc32(body)) + body

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Decode the ids from ``start`` to ``end`` (exclusive). Defaults to the whole block."""
        if block[:_PREFIX_BYTES] != struct.pack(
            _PREFIX, _MAGIC, crc32(block[_PREFIX_BYTES:])
        ):
            raise CorruptBlock("the block's checksum does not match its content")
        checksum, count, lanes, checkpoint_steps = struct.unpack_from(
            _FIELDS, block, _PREFIX_BYTES
        )
        if checksum != self.checksum:
            raise CorruptBlock("the block was written with another frequency table")
        span_size = lanes * checkpoint_steps
        checkpoint_table = np.frombuffer(
            block, "<i8", -(-count // span_size) * (lanes + 1), _HEADER_BYTES
        )
        stream = np.append(
            np.frombuffer(block, "<u4", -1, _HEADER_BYTES + checkpoint_table.nbytes), 0
        )

        end = count if end is None else min(end, count)
        span_start = start // span_size * span_size
        checkpoints = checkpoint_table.reshape(-1, lanes + 1)[
            start // span_size : -(-end // span_size)
        ]
        ids = self._decode_spans(
            checkpoints, stream, checkpoint_steps, end - span_start
        )
        return ids[start - span_start : end - span_start]

    @cached_property
    def _owners(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies)

    def _decode_spans(
        self,
        checkpoints: np.ndarray,
        stream: np.ndarray,
        checkpoint_steps: int,
        count: int,
    ) -> np.ndarray:
        """Decode ``count`` ids from consecutive checkpoints. Any extra values are undefined."""
        lanes = checkpoints.shape[1] - 1
        positions = checkpoints[:, 0].copy()
        states = checkpoints[:, 1:].flatten()
        ids = np.zeros((len(checkpoints), checkpoint_steps, lanes), "<u4")
        for step in range(min(checkpoint_steps, -(-count // lanes))):
            active_spans = -(-(count - step * lanes) // (checkpoint_steps * lanes))
            state = states[: active_spans * lanes]
            slot = state & ((1 << self._bits) - 1)
            symbols = self._owners[slot].astype(np.intp)
            ids[:active_spans, step] = symbols.reshape(active_spans, lanes)
            state >>= self._bits
            state *= self.frequencies[symbols]
            state += slot - self._starts[symbols]
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            offsets = np.searchsorted(renorm_lanes, np.arange(active_spans + 1) * lanes)
            words_read = offsets[1:] - offsets[:-1]
            read_indices = np.arange(len(renorm_lanes)) + np.repeat(
                positions[:active_spans] - offsets[:-1], words_read
            )
            state[renorm_lanes] = state[renorm_lanes] << 32 | stream.take(
                read_indices, mode="clip"
            )
            positions[:active_spans] += words_read
        return ids.ravel()
