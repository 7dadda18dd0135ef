import numpy as np
import pytest

from tests.llm.corpus import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.embedding_dedup import COSINE_THRESHOLD, group_similar_embeddings
from tillhouse.llm.multi_index import MultiIndex


def collect_embedding_groups(spark, vectors, labels, **options):
    rows = [*zip(range(len(vectors)), vectors.tolist(), labels.tolist())]
    return sorted(
        group_similar_embeddings(table(spark, "embeddings", rows), **options).collect()
    )


def brute_force_adjacency(vectors, labels):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= COSINE_THRESHOLD) & (
        labels[:, None] == labels
    )
    return adjacency & ~np.eye(len(unit_vectors), dtype=bool)


def test_nearest_cells_returns_all_cells_in_distance_order():
    vectors = np.random.default_rng(0).normal(size=(200, 9))
    index = MultiIndex.fit(vectors, 6)
    centroids = np.array(
        [[*left, *right] for left in index.first for right in index.second]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (index.nearest_cells(vectors, 36) == distances.argsort(axis=1)).all()


def test_pairs_near_threshold_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2_000, 64))
    vectors = np.vstack([vectors, vectors + 0.39 * rng.normal(size=vectors.shape)])
    vectors = vectors.astype(np.float32)
    labels = np.arange(4_000) % 4
    expected = brute_force_adjacency(vectors, labels).sum(axis=1)
    assert 1_000 < expected.sum() < 3_000

    rows = collect_embedding_groups(spark, vectors, labels)
    actual = np.array([row.n_links for row in rows])
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum()
    assert rows[0].index_recall == pytest.approx(
        actual.sum() / expected.sum(), abs=0.03
    )


def test_dense_cluster_spanning_tiles_counts_each_edge_once(spark, as_on_a_cluster):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=16) + 0.22 * rng.normal(size=(250, 16))
    vectors = np.vstack(
        [rng.normal(size=(150, 16)), cluster, cluster[:1].repeat(40, axis=0)]
    )
    vectors = vectors.astype(np.float32)
    labels = (np.arange(440) % 10 == 0).astype(int)
    adjacency = brute_force_adjacency(vectors, labels)

    rows = collect_embedding_groups(
        spark, vectors, labels, target_recall=1.01, tile_vectors=60
    )
    component_ids = reference_connected_components(len(vectors), np.argwhere(adjacency))
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    assert [(row.component_id, row.kept) for row in rows] == [
        (component_id, component_id == i)
        for i, component_id in enumerate(component_ids)
    ]


def test_invalid_vectors_have_no_edges_and_all_rows_are_returned(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    rows += [(23, [1.0, 2.0, 0.0], 1), (24, [1.0], 1)]
    duplicates = [(31, [1.0, 2.0], 1), (31, [1.0, 2.0], 1)]
    duplicates += [(None, [1e30, 2e30], 1), (30, [1e-30, 2e-30], 1)]
    vectors = with_conflicting_columns(
        table(spark, "embeddings", rows + duplicates), "kept", "n_links"
    )
    actual = [row[:4] for row in group_similar_embeddings(vectors).collect()]
    expected = [(i, 0, i, True) for i, *_ in rows] + [
        (i, 3, 30, i == 30) for i, *_ in duplicates
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
