"""SimHash near-duplicate detection using exact search over sharded vantage-point trees.

Texts are scanned once, and only fingerprints are shuffled afterwards. Fingerprints are deduplicated
before the search, so any number of copies of a text become a single point.

Edge cases: null or blank text has fingerprint zero and is matched normally. Every row gets a
result, even with a duplicate or null id. A group's id is null only if all of its ids are null.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    reduce_lists,
    concat_ranges,
    to_lists,
)
from tillhouse.llm.components import EDGES_SCHEMA, with_component_leaders
from tillhouse.llm.expressions import DOCUMENT_KEY_SCHEMA, document_key
from tillhouse.llm.vantage import HALF_MASKS, ShardTree, find_star_edges
from tillhouse.llm.words import SplitTexts, hash_strings, iter_text_blocks
from tillhouse.operators.best import first_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Bounds on the target shard size, which is the number of distinct fingerprints per partition.
SHARD_POINTS = (1_000, 2_000_000)

# Sample size for fitting the top levels of the trees: fingerprints per shard, and the overall cap.
_SAMPLES_PER_SHARD = 32
_MAX_SAMPLE_SIZE = 1_000_000

_BLOCK_BYTES = 1 << 20


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest id in the document's connected component, including its own. No match is missed.
    """
    fingerprints, groups = _group_fingerprints(docs, shingle_words, max_distance)
    component_ids = groups.select(
        "node", F.col("leader.key.doc_id").alias("component_id")
    )
    return lookup(fingerprints, {"node": component_ids}, ["key"]).select(
        "key.doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Ties on id are broken by content hashes, so the result is deterministic.
    """
    _, groups = _group_fingerprints(docs, shingle_words, max_distance)
    leader_keys = materialize(
        groups.where(F.col("first") == F.col("leader")).select("first.key")
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    keyed_docs = first_per_key(
        keyed_docs, ["key"], [F.xxhash64(F.to_json(F.col("row").dropFields("text")))]
    )
    return keyed_docs.join(leader_keys, "key", "left_semi").select("row.*")


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes.

    Shingles are built from ASCII-lowercased words and are not deduplicated. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    split = SplitTexts.of(pc.ascii_lower(texts))
    word_counts = split.lengths
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    widths = np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    shingle_tokens = split.words.take(
        concat_ranges(concat_ranges(split.offsets[:-1], shingle_counts), widths)
    )
    separator = pa.scalar(" ", shingle_tokens.type)
    hashes = hash_strings(
        pc.binary_join(to_lists(shingle_tokens, lengths_to_offsets(widths)), separator)
    )

    offsets = lengths_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(32):
        # Count two bit positions per sum, one in each 32-bit half of the hash.
        packed_counts = reduce_lists(np.add, (hashes >> bit) & (1 << 32 | 1), offsets)
        for position, count in (
            (bit, packed_counts & 0xFFFFFFFF),
            (bit + 32, packed_counts >> 32),
        ):
            fingerprints |= (2 * count > shingle_counts).astype(np.uint64) << position
    return fingerprints


def find_near_duplicate_edges(
    points: DataFrame, count: int, max_distance: int
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    ``points`` contains ``count`` distinct fingerprints in its ``node`` column.
    """
    spark = points.sparkSession
    shard_points = int(np.clip(count / get_shuffle_partitions(spark), *SHARD_POINTS))
    fraction = min(_SAMPLES_PER_SHARD / shard_points, _MAX_SAMPLE_SIZE / max(count, 1))
    sample = np.asarray(points.sample(fraction, seed=0).toArrow()["node"]).view(
        np.uint64
    )
    leaf_points = max(4, round(shard_points * fraction))
    trees = [
        ShardTree(sample, half_mask, max_distance, leaf_points)
        for half_mask in HALF_MASKS
    ]

    route = partial(_route_to_shards, trees=trees, leaf_points=leaf_points)
    shards = points.mapInArrow(
        route, "tree bigint, leaf bigint, tile bigint, node bigint"
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        fingerprints = np.sort(np.asarray(shard["node"]).view(np.uint64))
        nodes, parents = find_star_edges(
            fingerprints, HALF_MASKS[shard["tree"][0].as_py()], max_distance
        )
        return pa.table(
            {"node": nodes.view(np.int64), "parent": parents.view(np.int64)}
        )

    shard_key = ["tree", "leaf", "tile"]
    return (
        shards.repartition(get_shuffle_partitions(spark), *shard_key)
        .groupBy(shard_key)
        .applyInArrow(search_shard, EDGES_SCHEMA)
    )


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and distinct ones with their first row and component leader."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            nodes = compute_fingerprints(block["text"], shingle_words).view(np.int64)
            yield pa.record_batch({"key": block["key"], "node": nodes})

    keyed_docs = docs.select(document_key().alias("key"), "text")
    fingerprints = materialize(
        keyed_docs.mapInArrow(
            fingerprint_batches, f"key {DOCUMENT_KEY_SCHEMA}, node bigint"
        )
    )

    sort_key = F.struct(F.col("key.doc_id").isNull().alias("anonymous"), "key")
    groups = fingerprints.groupBy("node").agg(F.min(sort_key).alias("first"))
    groups, metrics = materialize_with_metrics(groups, count=F.count("*"))
    edges = find_near_duplicate_edges(
        groups.select("node"), metrics["count"], max_distance
    )
    return fingerprints, with_component_leaders(groups, edges)


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], trees: list[ShardTree], leaf_points: int
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its shards.

    A leaf that is too dense to split is hashed into buckets, with one tile per pair of buckets.
    """
    for batch in batches:
        points = np.asarray(batch["node"]).view(np.uint64)
        assignments = []
        for tree_id, tree in enumerate(trees):
            for leaf, fingerprints in tree.route(points):
                num_buckets = ceil(tree.sampled[leaf] / leaf_points)
                for tile in _assign_tiles(fingerprints, num_buckets):
                    assignments.append(
                        np.broadcast_arrays(
                            tree_id, leaf, tile, fingerprints.view(np.int64)
                        )
                    )
        if assignments:
            columns = [np.concatenate(column) for column in zip(*assignments)]
            yield pa.record_batch(columns, names=["tree", "leaf", "tile", "node"])


def _assign_tiles(fingerprints: np.ndarray, num_buckets: int) -> list[np.ndarray | int]:
    if num_buckets <= 2:
        return [0]
    bucket = (hash_rows([fingerprints]) % num_buckets).astype(np.int64)
    other_buckets = [(bucket + step) % num_buckets for step in range(1, num_buckets)]
    return [
        np.minimum(bucket, other) * num_buckets + np.maximum(bucket, other)
        for other in other_buckets
    ]
