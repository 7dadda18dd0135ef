"""Read and write token ids as compressed binary files, sorted by document id.

Directory layout:

    blocks/*.rans  token ids of whole documents, in independent blocks (see ``rans``)
    index/         Parquet, one row per block: its location in its file, the global offset of its
                   first token, and its document ids and lengths
    frequencies/   Parquet, the frequency table shared by all blocks; written last, so it also
                   serves as the completion marker

Edge cases: null text is treated as empty and produces only the EOS token. Rows with duplicate ids
are all written, ordered by a hash of their tokens. Null ids sort last. Extra columns are ignored.
Empty input produces a directory that reads back as an empty DataFrame.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from tillhouse.llm.arrays import from_blobs, lengths_to_offsets, to_blobs, to_lists
from tillhouse.llm.binary_files import create_file, read_range
from tillhouse.llm.rans import FrequencyTable
from tillhouse.llm.words import (
    Lexicon,
    SplitTexts,
    coalesce_small_partitions,
    release_memory,
    iter_text_blocks,
)
from tillhouse.operators.ordering import RunningAggregate, with_running
from tillhouse.storage.files import exists
from tillhouse.storage.scratch import materialize, workspace

BLOCK_TOKENS = 2_000_000
FILE_TOKENS = 16_000_000

# Approximate number of words whose token ids are cached per task.
WORD_CACHE_SIZE = 2_000_000

_WORDS_PER_CALL = 32
_BLOCK_BYTES = 3 << 20
_BLOCK_SCHEMA = (
    "shard int, block int, file string, offset bigint, bytes bigint, n_tokens bigint,"
    " doc_ids array<bigint>, lengths array<bigint>"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    by_words: bool = False,
    block_tokens: int = BLOCK_TOKENS,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each ``text`` into a new directory, appending ``eos_id`` as the only special token.

    Set ``by_words`` only if the tokenizer drops whitespace and never merges across it. Each distinct
    word is then encoded once per partition, which produces the same token ids much faster.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = (
        max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_type = np.min_scalar_type(vocab_size)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _WordEncoder(tokenizer, id_type)
            if by_words
            else partial(_encode_texts, tokenizer)
        )
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            release_memory()
            token_ids, offsets = encode(block["text"])
            ids_with_eos = np.insert(
                token_ids.astype(id_type, copy=False), offsets[1:], eos_id
            )
            blobs = to_blobs(ids_with_eos, offsets + np.arange(len(offsets)))
            yield pa.record_batch({"doc_id": block["doc_id"], "ids": blobs})

    with workspace(spark):
        texts = coalesce_small_partitions(docs).select(
            F.col("doc_id").cast("long"), "text"
        )
        tokens = materialize(texts.mapInArrow(tokenize, "doc_id bigint, ids binary"))
        counts = _count_ids(tokens, id_type, vocab_size)
        table = FrequencyTable.from_counts(counts)

        # ``serial`` only spreads identical rows across range partitions; their order is irrelevant.
        sort_keys = [F.asc_nulls_last("doc_id"), "hash", "serial"]
        row_id = F.monotonically_increasing_id()
        keyed_tokens = tokens.withColumns({"hash": F.xxhash64("ids"), "serial": row_id})
        partitioned = keyed_tokens.repartitionByRange(
            _choose_task_count(spark, counts.sum(), file_tokens), *sort_keys
        )
        write_partition = partial(
            _write, folder=folder, table=table, id_type=id_type, size=block_tokens
        )
        sorted_tokens = partitioned.sortWithinPartitions(*sort_keys).select(
            "doc_id", "ids"
        )
        blocks = materialize(sorted_tokens.mapInArrow(write_partition, _BLOCK_SCHEMA))

        start_offset = RunningAggregate(F.sum, F.col("n_tokens"))
        index = with_running(blocks, [], ["shard", "block"], start=start_offset).fillna(
            0, ["start"]
        )
        index.write.parquet(f"{folder}/index")
    frequencies = pa.table(
        {"id": np.arange(vocab_size), "frequency": table.frequencies}
    )
    spark.createDataFrame(frequencies).coalesce(1).write.parquet(
        f"{folder}/frequencies"
    )


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, end: int = 2**63 - 1
) -> DataFrame:
    """Read the documents whose first token offset is in ``[start, end)``; by default, all of them.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers. Blocks are decoded in parallel, from the nearest
    checkpoint. A checksum mismatch raises ``CorruptBlock``.
    """
    frequencies = spark.read.parquet(f"{folder}/frequencies").toArrow().sort_by("id")
    table = FrequencyTable(np.asarray(frequencies["frequency"]))
    index = spark.read.schema(f"{_BLOCK_SCHEMA}, start bigint").parquet(
        f"{folder}/index"
    )
    index = index.where(
        (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
    )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            offsets = lengths_to_offsets(entry["lengths"])
            start_doc, end_doc = np.searchsorted(
                entry["start"] + offsets[:-1], [start, end]
            )
            offsets = offsets[start_doc : end_doc + 1]
            block = read_range(
                f"{folder}/blocks", entry["file"], entry["offset"], entry["bytes"]
            )
            token_ids = table.decode(block, int(offsets[0]), int(offsets[-1]))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(entry["doc_ids"][start_doc:end_doc], pa.int64()),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_blobs(token_ids, offsets - offsets[0]),
                }
            )

    num_tasks = _choose_task_count(
        spark, index.agg(F.sum("n_tokens")).first()[0] or 0, FILE_TOKENS
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return index.repartition(num_tasks).mapInArrow(read_blocks, schema)


class _WordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype) -> None:
        # Words are batched into one call, delimited by a token that cannot occur inside a word.
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._tokenizer = tokenizer
        self._mark = tokenizer.token_to_id("\n")
        self._lexicon = Lexicon(WORD_CACHE_SIZE)
        self._id_type = id_type
        self._known = to_lists(np.zeros(0, id_type), lengths_to_offsets([]))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = SplitTexts.of(texts)
        word_ids, first_new_id, new_words = self._lexicon.number(split.words)
        words = new_words.to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        word_batches = [
            "\n".join([*words[i : i + _WORDS_PER_CALL], ""]) for i in batch_starts
        ]
        delimited_ids, _ = _encode_texts(
            self._tokenizer, pa.array(word_batches, pa.string())
        )
        word_ends = np.flatnonzero(delimited_ids == self._mark)
        new_token_ids = delimited_ids[delimited_ids != self._mark].astype(self._id_type)
        new_entries = to_lists(
            new_token_ids, np.append(0, word_ends - np.arange(len(word_ends)))
        )
        self._known = pa.concat_arrays([self._known[:first_new_id], new_entries])
        token_ids = self._known.take(word_ids)
        return (
            np.asarray(token_ids.values),
            np.asarray(token_ids.offsets)[split.offsets],
        )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )
        for text in texts.fill_null("").to_pylist()
    ]
    return np.concatenate([np.zeros(0, np.uint32), *encoded]), lengths_to_offsets(
        [*map(len, encoded)]
    )


def _count_ids(tokens: DataFrame, id_type: np.dtype, vocab_size: int) -> np.ndarray:
    """Count occurrences of each token id. Tasks pre-aggregate and emit at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            np.add.at(counts, from_blobs(batch["ids"], id_type)[0], 1)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    token_ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    counts = np.zeros(vocab_size, np.int64)
    counts[np.asarray(token_ids)] = np.asarray(totals)
    return counts


def _choose_task_count(
    spark: SparkSession, num_tokens: int, tokens_per_task: int
) -> int:
    """Return enough tasks for ``tokens_per_task``, using every core that would get a block."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        ceil(num_tokens / tokens_per_task),
        min(num_cores, ceil(num_tokens / BLOCK_TOKENS)),
        1,
    )


def _write(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    table: FrequencyTable,
    id_type: np.dtype,
    size: int,
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition to a single file and yield an index row for each block."""
    blocks = _iter_token_blocks(batches, id_type, size)
    if (first_block := next(blocks, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    filename, output = create_file(f"{folder}/blocks", f"{shard:06d}", "rans")
    with output:
        for block_id, (doc_ids, token_ids, offsets) in enumerate(
            chain([first_block], blocks)
        ):
            byte_offset = output.tell()
            list_offsets = [0, len(doc_ids)]
            yield pa.record_batch(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "block": pa.array([block_id], pa.int32()),
                    "file": [filename],
                    "offset": [byte_offset],
                    "bytes": [output.write(table.encode(token_ids))],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": to_lists(doc_ids, list_offsets),
                    "lengths": to_lists(np.diff(offsets), list_offsets),
                }
            )


def _iter_token_blocks(
    batches: Iterable[pa.RecordBatch], id_type: np.dtype, size: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Regroup whole documents into blocks, flushing each block once it reaches ``size`` tokens."""
    doc_ids = pa.array([], pa.int64())
    token_ids = np.zeros(0, id_type)
    offsets = lengths_to_offsets([])
    for batch in batches:
        batch_token_ids, batch_offsets = from_blobs(batch["ids"], id_type)
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        offsets = np.append(offsets, batch_offsets[1:] + len(token_ids))
        token_ids = np.append(token_ids, batch_token_ids)
        while len(token_ids) >= size:
            num_docs = int(np.searchsorted(offsets, size))
            block_end = offsets[num_docs]
            yield doc_ids[:num_docs], token_ids[:block_end], offsets[: num_docs + 1]
            doc_ids = doc_ids[num_docs:]
            token_ids = token_ids[block_end:]
            offsets = offsets[num_docs:] - block_end
    if len(doc_ids):
        yield doc_ids, token_ids, offsets
