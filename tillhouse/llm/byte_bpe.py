"""Byte-level BPE as column expressions, producing the same token ids as tiktoken.

Higher-order functions fold the ranked merges over a word's bytes, looking up ranks in a literal
map. This runs once per distinct word in a partition: one Arrow step pre-tokenizes the texts and
emits each new word as a row ahead of the documents that use it, and a second reassembles the
documents from the encoded words. There is no shuffle, so no word or source can become a hot key.

Edge cases: null text is encoded as empty. Rows are encoded independently, regardless of their ids.
There are no special tokens. A character classified as a letter or digit only in a newer Unicode
version than tiktoken's may be split differently; it still decodes losslessly.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    from_blobs,
    lengths_to_offsets,
    run_offsets,
    to_blobs,
    to_lists,
)
from tillhouse.llm.expressions import json_literal, let, unpack_row
from tillhouse.llm.words import (
    Lexicon,
    coalesce_small_partitions,
    release_memory,
    iter_text_blocks,
)

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Approximate number of word encodings cached per task.
WORD_CACHE_SIZE = 1_500_000

# The fold copies a word once per merge, so longer words use an equivalent heap-based encoder.
LONGEST_FOLDED_WORD = 1_000

# The fold packs each piece into one integer. From high to low bits: its merge rank with the next
# piece, its position in the word, and its id. The minimum thus starts the leftmost lowest-rank merge.
_ID_BITS, _RANK_SHIFT = 26, 36

_SPREAD = 7919

# Each task runs two Python workers, which process small blocks and release memory after each one.
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class ByteBpe:
    """A BPE tokenizer defined by a split pattern and the rank (token id) of each byte sequence."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a tiktoken rank file, which has a base64 token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(
        self, docs: DataFrame, remembered_words: int = WORD_CACHE_SIZE
    ) -> DataFrame:
        """Replace ``text`` with its ``token_ids``, overwriting any existing column of that name."""
        passthrough = F.struct("*").withField("token_ids", F.lit(0)).dropFields("text")
        input_df = coalesce_small_partitions(docs).select(
            passthrough.alias("row"), "text"
        )

        def build_schema(ddl: str) -> StructType:
            return StructType(
                [input_df.schema["row"], *StructType.fromDDL(ddl)]
            ).toNullable()

        pretokenize = partial(
            _pretokenize_batches,
            ranks=self.ranks,
            pattern=self.pattern,
            capacity=remembered_words,
        )
        word = F.col("word")
        word_ids = F.when(word.isNull(), F.col("ids")).otherwise(self.encode_word(word))
        pretoken_schema = build_schema(
            "numbers binary, number int, word binary, ids array<int>"
        )
        encoded_df = (
            input_df.mapInArrow(pretokenize, pretoken_schema)
            .select("row", "numbers", "number", word_ids.alias("ids"))
            .mapInArrow(_assemble_token_ids, build_schema("token_ids array<int>"))
        )
        return unpack_row(encoded_df, token_ids=F.col("token_ids"))

    def encode_word(self, word: Column) -> Column:
        """Encode a binary word of 1 to ``LONGEST_FOLDED_WORD`` bytes as token ids.

        A word in the vocabulary maps directly to its id, even if the merges would not produce it.
        """
        merged_ids = let(self._rank_map(), partial(self._folded, word))
        return let(
            self._own_id(word),
            lambda id_: F.when(id_.isNull(), merged_ids).otherwise(F.array(id_)),
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to bytes, skipping null and out-of-vocabulary ids."""
        by_id = {
            rank: base64.b64encode(token).decode() for token, rank in self.ranks.items()
        }
        pieces = json_literal(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], "array<binary>"
        )
        # Casting to string preserves the raw bytes, even when a piece ends mid-character.
        pieces = pieces.cast("array<string>")
        joined = F.array_join(
            F.transform(token_ids, lambda token_id: F.get(pieces, token_id)), ""
        )
        return joined.cast("binary")

    def _folded(self, word: Column, rank_map: Column) -> Column:
        """Apply BPE as a fold, merging the leftmost lowest-rank adjacent pair at each step."""
        sentinel_id = self._unused_id
        num_buckets = self._unused_id + 1
        no_merge_rank = F.lit(sentinel_id << _RANK_SHIFT)

        def get_rank(left: Column, right: Column) -> Column:
            rank = rank_map[(left + right * _SPREAD) % num_buckets][right]
            return F.coalesce(F.shiftleft(rank, _RANK_SHIFT), no_merge_rank)

        def get_id(piece: Column) -> Column:
            return piece.bitwiseAND((1 << _ID_BITS) - 1)

        def init_pieces(ids: Column) -> Column:
            def pack_piece(id_: Column, index: Column) -> Column:
                position = F.shiftleft(index.cast("long"), _ID_BITS)
                return (
                    get_rank(id_, F.get(ids, index + 1))
                    .bitwiseOR(position)
                    .bitwiseOR(id_)
                )

            return F.transform(ids, pack_piece)

        def merge_pair(
            pieces: Column, min_piece: Column, right_idx: Column, prev: Column
        ) -> Column:
            """Merge ``min_piece`` with the piece at ``right_idx`` and re-rank the preceding piece."""
            new_id = F.shiftright(min_piece, _RANK_SHIFT)
            position = min_piece.bitwiseAND((1 << _RANK_SHIFT) - (1 << _ID_BITS))
            merged = (
                get_rank(new_id, get_id(pieces[right_idx + 1]))
                .bitwiseOR(position)
                .bitwiseOR(new_id)
            )
            unranked = prev.bitwiseAND((1 << _RANK_SHIFT) - 1)
            reranked = get_rank(get_id(prev), new_id).bitwiseOR(unranked)
            return F.transform(
                F.array_remove(pieces, pieces[right_idx]),
                lambda piece: F.when(piece == min_piece, merged)
                .when(piece == prev, reranked)
                .otherwise(piece),
            )

        def merge_step(pieces: Column, _: Column) -> Column:
            def try_merge(min_piece: Column) -> Column:
                def merge_at(right_idx: Column) -> Column:
                    return let(
                        pieces[right_idx - 2],
                        partial(merge_pair, pieces, min_piece, right_idx),
                    )

                # array_position is 1-based, so it equals the 0-based index of the next piece.
                merged = let(F.array_position(pieces, min_piece), merge_at)
                return F.when(min_piece < no_merge_rank, merged).otherwise(pieces)

            return let(F.array_min(pieces), try_merge)

        # ISO-8859-1 maps each byte to the code point with the same value.
        characters = F.split(F.decode(word, "ISO-8859-1"), "")
        byte_ids = json_literal(
            [self.ranks[bytes([value])] for value in range(256)], "array<bigint>"
        )
        # Pad both ends with a sentinel that never merges, so that every merge has neighbours.
        pad = F.array(F.lit(sentinel_id).cast("long"))
        ids = F.concat(
            pad, F.transform(characters, lambda byte: byte_ids[F.ascii(byte)]), pad
        )
        return F.aggregate(
            F.array_repeat(F.lit(0), F.length(word) - 1),
            let(ids, init_pieces),
            merge_step,
            lambda pieces: F.transform(
                F.slice(pieces, 2, F.size(pieces) - 2),
                lambda piece: get_id(piece).cast("int"),
            ),
        )

    def _rank_map(self) -> Column:
        """Build the merge rank lookup, bucketed by a hash of both ids and keyed by the right id.

        Spark map lookups are linear scans, so this is an array of many small maps. With as many
        buckets as ids, no two pairs share both the hash and the right id.
        """
        ranks = self.ranks
        buckets = [{} for _ in range(self._unused_id + 1)]
        for token, rank in ranks.items():
            for split_idx in range(1, len(token)):
                left = ranks.get(token[:split_idx])
                right = ranks.get(token[split_idx:])
                if left is not None and right is not None:
                    buckets[(left + right * _SPREAD) % len(buckets)][right] = rank
        return json_literal(buckets, "array<map<string, long>>").cast(
            "array<map<long, long>>"
        )

    def _own_id(self, word: Column) -> Column:
        """Look up a whole word's token id by CRC32 bucket and hex key. Return null if absent."""
        buckets = [{} for _ in range(len(self.ranks) // 4)]
        for token, rank in self.ranks.items():
            buckets[crc32(token) % len(buckets)][token.hex().upper()] = rank
        tokens = json_literal(buckets, "array<map<string, int>>")
        return tokens[F.crc32(word) % len(buckets)][F.hex(word)]

    @property
    def _unused_id(self) -> int:
        return max(self.ranks.values()) + 1


def _pretokenize_batches(
    batches: Iterator[pa.RecordBatch],
    ranks: Mapping[bytes, int],
    pattern: str,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    """For each block, emit one row per new word, followed by the documents as word indices."""
    find_words = regex.compile(pattern).findall
    lexicon = Lexicon(capacity)
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        release_memory()
        texts = block["text"].fill_null("").to_pylist()
        doc_words = [
            pa.array(find_words(text, concurrent=False), pa.binary()) for text in texts
        ]
        word_indices, first_idx, new_words = lexicon.number(pa.concat_arrays(doc_words))
        documents = {
            "row": block["row"],
            "numbers": to_blobs(
                word_indices, lengths_to_offsets([len(words) for words in doc_words])
            ),
        }
        is_long = np.asarray(pc.binary_length(new_words)) > LONGEST_FOLDED_WORD
        long_ids = [
            _encode_word_with_heap(word, ranks)
            for word in new_words.filter(is_long).to_pylist()
        ]
        ids = pa.array([None, *long_ids], pa.list_(pa.int32()))
        words = {
            "number": np.arange(first_idx, first_idx + len(new_words), dtype=np.int32),
            "word": new_words.take(pa.array(np.arange(len(new_words)), mask=is_long)),
            "ids": ids.take(is_long.cumsum() * is_long),
        }
        rows = pa.concat_tables(
            [pa.table(words), pa.table(documents)], promote_options="default"
        )
        yield from rows.select([*documents, *words]).to_batches()


def _assemble_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cache the token ids from word rows and concatenate them for each document row."""
    cache = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        release_memory()
        is_word = np.asarray(batch["number"].is_valid())
        run_bounds = run_offsets(is_word)
        for start, end in zip(run_bounds, run_bounds[1:]):
            rows = batch[start:end]
            if is_word[start]:
                cache_prefix = cache[: rows["number"][0].as_py()]
                cache = pa.concat_arrays([cache_prefix, rows["ids"].cast(cache.type)])
            else:
                word_indices, offsets = from_blobs(rows["numbers"], np.int32)
                ids = cache.take(word_indices)
                token_ids = to_lists(ids.values, np.asarray(ids.offsets)[offsets])
                yield pa.record_batch({"row": rows["row"], "token_ids": token_ids})
    del cache
    release_memory()


def _encode_word_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word of any length with a min-heap of merges. Pieces are keyed by start offset."""
    if word in ranks:
        return [ranks[word]]
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    merge_heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int | None) -> None:
        end = end_by_start.get(end_by_start.get(start))
        if end and word[start:end] in ranks:
            heapq.heappush(merge_heap, (ranks[word[start:end]], start, end))

    for start in range(len(word)):
        push_candidate(start)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        if end_by_start.get(end_by_start.get(start)) == end:
            del end_by_start[end_by_start[start]]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start_by_end.get(start))
            push_candidate(start)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
