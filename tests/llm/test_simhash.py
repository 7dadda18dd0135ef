import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    reference_connected_components,
    documents,
    split_lowercase_words,
    prose,
    with_conflicting_columns,
)
from tillhouse.llm import simhash
from tillhouse.llm.components import EDGES_SCHEMA, find_component_roots
from tillhouse.llm.vantage import HALF_MASKS, ShardTree


def reference_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def make_clustered_fingerprints():
    """Generate random fingerprints, neighbours at Hamming distances 1-6 and two dense clusters."""
    rng = random.Random(0)

    def flip_bits(value, bits, count):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    points = [rng.getrandbits(64) for _ in range(2_000)]
    points += [flip_bits(point, range(64), 1 + i % 6) for i, point in enumerate(points)]
    points += [
        flip_bits(points[0], range(24, 40), rng.randint(0, 6)) for _ in range(1_500)
    ]
    points += [points[1] ^ rng.getrandbits(20) for _ in range(500)]
    return np.unique(np.array(points, np.uint64))


def test_simhash_groups_match_brute_force(spark, as_on_a_cluster):
    texts = [*EDGE_CASE_TEXTS, prose(0, 20_000), *[prose(1)] * 40, prose(1).upper()]
    texts += [
        f"{prose(seed % 5 + 2, 400)} {prose(seed, seed % 9)}" for seed in range(60)
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (i, j) for i, j in pairs if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    ]
    groups = reference_connected_components(len(texts), edges)
    assert len(set(groups)) < len(set(fingerprints))

    groups_df = simhash.find_simhash_groups(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    )
    actual = sorted(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in groups_df.collect()
    )
    assert actual == [*zip(range(len(texts)), fingerprints, groups)]


@pytest.mark.parametrize("max_distance", [3, 4])
def test_small_overlapping_shards_and_tiles_preserve_connectivity(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "SHARD_POINTS", (150, 150))
    points = np.sort(make_clustered_fingerprints().view(np.int64))
    bits = points.view(np.uint64)
    near_pairs = np.argwhere(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    )
    groups = reference_connected_components(len(points), near_pairs)
    expected = [(points[i], points[j]) for i, j in enumerate(groups) if i != j]

    nodes_df = spark.createDataFrame(pa.table({"node": points}))
    edges = simhash.find_near_duplicate_edges(nodes_df, len(points), max_distance)
    assert sorted(find_component_roots(edges).collect()) == expected


def test_shard_tree_prunes_most_pairs():
    points = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    tree = ShardTree(points[::50], HALF_MASKS[0], 3, 32)
    shard_sizes = [len(members) for _, members in tree.route(points)]
    assert sum(size**2 for size in shard_sizes) < 0.05 * len(points) ** 2
    assert sum(shard_sizes) < 3 * len(points)


def test_merges_long_path_and_star_components_across_tasks(spark, as_on_a_cluster):
    path = random.Random(0).sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((1_999, leaf) for leaf in range(1_000, 1_500))]
    actual = find_component_roots(
        spark.createDataFrame(edges, EDGES_SCHEMA), edges_per_task=200
    ).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 300)] + [
        (node, 1_000) for node in (*range(1_001, 1_500), 1_999)
    ]


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    a, b, c, d = map(prose, range(4))
    rows = [
        (5, a),
        (5, a),
        (5, a, "other"),
        (7, a),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
    ]
    rows += [(9, d), (8, d + " "), (3, None), (2, "")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped = simhash.drop_simhash_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert_columns_preserved(deduped := deduped.collect())
    assert len(deduped) == 5
    expected = {(5, a), (5, b), (None, c), (8, d + " "), (2, "")}
    assert {(row.doc_id, row.text) for row in deduped} == expected
