"""An n-gram language model with interpolated modified Kneser-Ney smoothing, for perplexity scoring.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
Texts are tokenized into ASCII-lowercased words followed by an end token, and the initial context is
padded with start tokens. No n-grams are pruned.

Spark counts the words and then the n-grams, with one shuffle per order from highest to lowest. Each
order supplies the continuation counts and context statistics for the next lower order. Counts are
pre-aggregated before every shuffle and partitioned by the hash of the whole n-gram, so frequent
words and contexts do not cause skew. Each task writes its shard as sorted hash arrays. Scoring
memory-maps those files and needs no shuffle.

Edge cases: a null text is treated as empty and scored as just the end token. Duplicate rows are
counted each time. Unknown words share one extra vocabulary entry. A model trained on no rows has
only that entry and assigns every text probability one. Existing score columns are replaced.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, groupby
from math import ceil
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    hash_rows,
    downcast_unsigned,
    lengths_to_offsets,
    reduce_lists,
    concat_ranges,
)
from tillhouse.llm.binary_files import create_file, get_local_path
from tillhouse.llm.hash_arrays import MemoryMappedTable, write_shard
from tillhouse.llm.ngram_counts import SHARD_PAYLOAD_SCHEMA, NgramCounts
from tillhouse.llm.words import SplitTexts, hash_strings, iter_text_blocks
from tillhouse.session import freeing_shuffles, get_shuffle_partitions
from tillhouse.storage.files import exists
from tillhouse.storage.scratch import materialize

NGRAM_ORDER = 3
TOKENS_PER_SHARD = 1_500_000

# Discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Words never contain whitespace, so this cannot collide with a real word.
_END_TOKEN = " end"

# Id 0 is reserved for unknown words. Vocabulary ids start at 2.
_START_TOKEN_ID = 1

# Count columns per n-gram: its own count and, below the highest order, the total count of its
# continuations and the number of those with a count of 1, 2 and 3+.
_NUM_COLUMNS = 5

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, unigram_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``files`` lists the vocabulary shards, then the shards of each order."""

    folder: str
    arrays: str
    files: list[list[str | None]]
    discounts: list[tuple[float, float, float]]
    empty_context: list[int]
    tokens: int
    distinct_tokens: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        order: int = NGRAM_ORDER,
        tokens_per_shard: int = TOKENS_PER_SHARD,
    ) -> "KneserNeyModel":
        """Train on the ``text`` column and save the model to a new folder on shared storage."""
        spark = docs.sparkSession
        texts = docs.select("text")
        arrays_name = f"arrays-{uuid4().hex}"
        path_prefix = f"{folder}/{arrays_name}"

        shards = get_shuffle_partitions(spark)
        word_counts = _repartition_by_shard(
            texts.mapInArrow(
                partial(_count_words, shards=shards), SHARD_PAYLOAD_SCHEMA
            ),
            shards,
        )
        metadata_df = word_counts.mapInArrow(
            partial(_store_words, folder=path_prefix, shards=shards),
            SHARD_PAYLOAD_SCHEMA,
        )
        with freeing_shuffles(spark):
            metadata_df = materialize(metadata_df)
        ((vocab_files, (tokens, distinct_tokens, *_)),) = _collect_shard_metadata(
            metadata_df, [0], shards
        )

        shards = max(shards, ceil(tokens / tokens_per_shard))
        load_words = _make_table_loader(spark, path_prefix, "words")
        count_ngrams = partial(
            _count_ngrams, words=partial(load_words, vocab_files, 2), order=order
        )
        payloads = texts.mapInArrow(
            partial(count_ngrams, shards=shards), SHARD_PAYLOAD_SCHEMA
        )
        for length in range(order, 0, -1):
            store_ngrams = partial(
                _store_ngrams, folder=path_prefix, length=length, shards=shards
            )
            payloads = _repartition_by_shard(payloads, shards).mapInArrow(
                store_ngrams, SHARD_PAYLOAD_SCHEMA
            )
        ngram_files, stats = zip(
            *_collect_shard_metadata(payloads, range(1, order + 1), shards)
        )

        total, distinct, singletons, doubletons, *_ = stats[0]
        model = cls(
            folder,
            arrays_name,
            [vocab_files, *ngram_files],
            [_estimate_discounts(*order_stats[2:]) for order_stats in stats],
            [total, singletons, doubletons, distinct - singletons - doubletons],
            tokens,
            distinct_tokens,
        )
        model_df = spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(asdict(model)))
        )
        model_df.write.text(f"{folder}/model")
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNeyModel":
        """Load a trained model from ``folder``."""
        params = json.loads(spark.read.text(f"{folder}/model").first()[0])
        return cls(**{**params, "folder": folder})

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace the ``text`` column with its scores.

        ``score`` is the log10 probability of the text and ``perplexity`` is per token. As a
        baseline, ``unigram_score`` is the log10 probability under add-one smoothing of the word
        counts. ``n_known`` is how many of the ``n_tokens`` tokens occur in the training data.
        """
        scores_schema = StructType.fromDDL(_SCORES_SCHEMA)
        docs = docs.drop(*scores_schema.names)
        path_prefix = f"{self.folder}/{self.arrays}"
        order = len(self.discounts)
        load_words, load_ngrams = (
            _make_table_loader(docs.sparkSession, path_prefix, k)
            for k in ("words", "ngrams")
        )
        # Capture a plain dict so the task closure does not serialize the model class.
        params = asdict(self)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocab_files, *ngram_files = params["files"]
            vocabulary = load_words(vocab_files, 2)
            tables = [
                *map(load_ngrams, ngram_files, [_NUM_COLUMNS] * (order - 1) + [1])
            ]
            for block in iter_text_blocks(batches):
                ids, counts, offsets = _token_ids(block["text"], vocabulary)
                probabilities = _interpolate_probabilities(ids, offsets, tables, params)
                unigram_probs = (counts + 1) / (
                    params["tokens"] + params["distinct_tokens"] + 1
                )
                score = reduce_lists(np.add, np.log10(probabilities), offsets)
                columns = [
                    np.diff(offsets),
                    reduce_lists(np.add, counts > 0, offsets),
                    reduce_lists(np.add, np.log10(unigram_probs), offsets),
                    score,
                    10 ** (-score / np.diff(offsets)),
                ]
                passthrough = block.drop_columns("text")
                yield pa.record_batch(
                    passthrough.columns + columns,
                    names=passthrough.schema.names + scores_schema.names,
                )

        return docs.mapInArrow(
            score_batches, StructType([*docs.drop("text").schema, *scores_schema])
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the text offsets."""
    split = SplitTexts.of(pc.ascii_lower(texts))
    distinct, indices = split.distinct()
    hashes = np.append(hash_strings(distinct), hash_strings(pa.array([_END_TOKEN])))
    indices = np.insert(indices, split.offsets[1:], len(distinct))
    return hashes, indices, lengths_to_offsets(split.lengths + 1)


def _token_ids(
    texts: pa.Array, words: MemoryMappedTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's id and training count, and the text offsets."""
    hashes, indices, offsets = _tokenize(texts)
    counts, ids = words.look_up(hash_rows([hashes]))
    return downcast_unsigned(ids)[indices], counts[indices], offsets


def _pad_with_start_tokens(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend start tokens to each text. Return the padded ids and the real tokens' positions."""
    padded = np.insert(ids, np.repeat(offsets[:-1], order - 1), _START_TOKEN_ID)
    starts = offsets[:-1] + np.arange(1, len(offsets)) * (order - 1)
    return padded, concat_ranges(starts, np.diff(offsets))


def _count_words(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        hashes, indices, _ = _tokenize(block["text"])
        yield NgramCounts([hashes], [np.bincount(indices)]).parcels(shards)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], words: partial, order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    vocabulary = words()
    for block in iter_text_blocks(batches):
        ids, _, offsets = _token_ids(block["text"], vocabulary)
        padded, positions = _pad_with_start_tokens(ids, offsets, order)
        columns = [padded[positions - lag] for lag in reversed(range(order))]
        yield NgramCounts(columns, [np.ones(len(ids), np.uint8)]).summed().parcels(
            shards
        )


def _repartition_by_shard(payloads: DataFrame, shards: int) -> DataFrame:
    """Give each shard its own partition. Metadata rows (negative ids) are spread across them."""
    return payloads.repartitionById(shards, "shard")


def _merge_shard_counts(
    batches: Iterator[pa.RecordBatch], metadata_batches: list[pa.RecordBatch]
) -> Iterator[tuple[int, NgramCounts]]:
    """Sum the task's shard counts, if any, and append upstream metadata to ``metadata_batches``."""

    def extract_payloads(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
        is_metadata = pc.less(batch["shard"], 0)
        metadata_batches.append(batch.filter(is_metadata))
        return zip(*batch.filter(pc.invert(is_metadata)).to_pydict().values())

    for shard, rows in groupby(
        chain.from_iterable(map(extract_payloads, batches)), itemgetter(0)
    ):
        yield shard, NgramCounts.received(payload for _, payload in rows)


def _store_words(
    batches: Iterator[pa.RecordBatch], folder: str, shards: int
) -> Iterator[pa.RecordBatch]:
    for shard, words in _merge_shard_counts(batches, []):
        (counts,) = words.counts
        # Frequent words get small ids, which encode more compactly.
        ranks = np.argsort(np.argsort(-counts.astype(np.int64), kind="stable"))
        ids = downcast_unsigned(ranks * shards + shard + _START_TOKEN_ID + 1)
        vocabulary = NgramCounts(words.ids, [counts, ids])
        yield _write(f"{folder}-words", 0, shard, vocabulary, stored_bits=64)


def _store_ngrams(
    batches: Iterator[pa.RecordBatch], folder: str, length: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Write a shard of n-grams of the given length and emit counts for the next lower order."""
    metadata_batches: list[pa.RecordBatch] = []
    for shard, ngrams in _merge_shard_counts(batches, metadata_batches):
        yield _write(f"{folder}-ngrams", length, shard, ngrams, stored_bits=32)
        if length > 1:
            # An n-gram made up of start tokens only ever occurs as a context.
            is_observed = ngrams.counts[0] > 0
            ids, count = [column[is_observed] for column in ngrams.ids], ngrams.counts[
                0
            ][is_observed]
            zeros = np.zeros(len(count), np.uint8)
            count_flags = [
                flag.view(np.uint8) for flag in (count == 1, count == 2, count > 2)
            ]
            suffixes = NgramCounts(ids[1:], [zeros + 1, *[zeros] * 4])
            contexts = NgramCounts(ids[:-1], [zeros, count, *count_flags])
            yield NgramCounts.joined([suffixes, contexts]).summed().parcels(shards)
    yield from metadata_batches


def _write(
    folder: str, length: int, shard: int, ngrams: NgramCounts, stored_bits: int
) -> pa.RecordBatch:
    """Write a shard and return its metadata: file name, total, size and counts of counts 1 to 4."""
    name, output = create_file(folder, f"{length}-{shard:06d}", "bin")
    with output:
        write_shard(output, hash_rows(ngrams.ids), ngrams.counts, stored_bits)
    count = ngrams.counts[0]
    stats = [
        int(values.sum())
        for values in (count, count > 0, *(count == n for n in range(1, 5)))
    ]
    metadata = json.dumps([length, shard, name, stats]).encode()
    return pa.record_batch(
        {"shard": pa.array([~shard], pa.int32()), "parcel": [metadata]}
    )


def _collect_shard_metadata(
    metadata_df: DataFrame, lengths: Sequence[int], shards: int
) -> list[tuple[list[str | None], list[int]]]:
    """Run the job and return the shard files and summed statistics for each n-gram length."""
    files = {length: [None] * shards for length in lengths}
    totals = {length: np.zeros(6, np.int64) for length in lengths}
    for _, metadata in metadata_df.collect():
        length, shard, name, stats = json.loads(metadata)
        files[length][shard] = name
        totals[length] += stats
    return [(files[length], totals[length].tolist()) for length in lengths]


def _estimate_discounts(*counts_of_counts: int) -> tuple[float, float, float]:
    """Estimate an order's three discounts from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _interpolate_probabilities(
    ids: np.ndarray,
    offsets: np.ndarray,
    tables: Sequence[MemoryMappedTable],
    params: dict,
) -> np.ndarray:
    """Compute each token's probability, interpolating from uniform up to the highest order."""
    padded, positions = _pad_with_start_tokens(ids, offsets, len(tables))
    probability = np.full(len(ids), 1 / (params["distinct_tokens"] + 1))
    total, *counts_of_counts = params["empty_context"]
    for length, (table, discounts) in enumerate(zip(tables, params["discounts"]), 1):
        # Row i is the n-gram ending at position i. Row i - 1 is the context for the next order.
        ngram_hashes = hash_rows(
            [np.roll(padded, lag) for lag in reversed(range(length))]
        )
        counts, *context_stats = table.look_up(ngram_hashes)
        count = counts[positions]
        backoff_mass = sum(
            discount * n for discount, n in zip(discounts, counts_of_counts)
        )
        mass = (
            count
            - np.array([0, *discounts])[np.minimum(count, 3)]
            + backoff_mass * probability
        )
        np.divide(mass, total, out=probability, where=np.greater(total, 0))
        if context_stats:
            total, *counts_of_counts = (
                column[positions - 1] for column in context_stats
            )
    return probability


def _make_table_loader(spark: SparkSession, path_prefix: str, kind: str) -> partial:
    """Return a loader that memory-maps tables in tasks. Spark downloads remote files first."""
    folder = f"{path_prefix}-{kind}"
    if get_local_path(folder) is None and exists(spark, folder):
        spark.sparkContext.addFile(folder, recursive=True)
    return partial(_mmap_table, folder)


def _mmap_table(
    folder: str, names: Sequence[str | None], width: int
) -> MemoryMappedTable:
    path = get_local_path(folder) or SparkFiles.get(folder.rpartition("/")[2])
    return MemoryMappedTable([name and f"{path}/{name}" for name in names], width)
