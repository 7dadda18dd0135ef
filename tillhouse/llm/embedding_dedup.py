"""Near-duplicate detection for embeddings by cosine similarity, using an inverted multi-index.

Exact duplicates are collapsed first. Each distinct vector is then indexed in its nearest (home)
cell and probes as many nearby cells as needed to reach a target recall. A task handles one grid row
for one label, or one tile of an oversized row, and verifies query vectors against indexed vectors
in double precision. It returns link counts and star graphs instead of pairs, so the output for a
dense cluster is linear in its size.

Edge cases: a vector has no links if it is null, empty or zero, has a null or non-finite component,
or has a null label. Vectors of different dimensions are never compared. Every row gets a result,
even if its id is duplicated or null, and duplicate rows count as links of each other. A component's
id is null only if all of its members' ids are null. Other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import from_lists, parent_indices, run_offsets, to_lists
from tillhouse.llm.components import contract_edges, with_component_leaders
from tillhouse.llm.multi_index import MultiIndex
from tillhouse.operators.lookup import lookup
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize, materialize_with_metrics

COSINE_THRESHOLD = 0.93
TARGET_RECALL = 0.98

# Codebook training sample: vectors per codeword, and the cap on the total.
SAMPLES_PER_CODEWORD = 64
SAMPLE_ROWS = 50_000

# A tile's query and indexed sides each hold about one task's share of vectors, within these bounds.
VECTORS_PER_TILE = 20_000
_MIN_VECTORS_PER_TILE = 200

_VECTORS_PER_CELL = 64
_HELD_OUT_VECTORS = 2_000
_RECALL_QUERIES = 500
_COSINES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class SearchPlan:
    """An index, the number of cells each vector probes, and the recall against brute force."""

    index: MultiIndex
    probes: int
    recall: float


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    tile_vectors: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Cluster rows by linking those with equal labels and cosine similarity >= ``threshold``.

    Expects ``vec_id``, ``embedding`` and ``label``. For each row, returns ``vec_id``, ``n_links``,
    ``component_id`` (the smallest id in its connected component), ``kept`` (whether that is its own
    id) and ``index_recall`` (measured for sampled vectors against the full dataset). Pairs below
    ``threshold`` are never linked.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    # Two hashes make collisions negligible and are a much cheaper join key than the vector.
    key = F.struct(
        *(F.xxhash64(F.lit(seed), "label", embedding).alias(seed) for seed in "ab")
    )
    df = vectors.select(F.col("vec_id").cast("long"), "label", embedding)
    df = df.withColumn("key", F.when(is_valid, key))

    distinct_df = df.where(F.col("key").isNotNull()).groupBy(
        "key", "label", "embedding"
    )
    distinct_df = distinct_df.agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")
    )
    distinct_df, metrics = materialize_with_metrics(
        distinct_df.withColumn("node", F.monotonically_increasing_id()),
        count=F.count("*"),
    )
    search = plan_search(
        distinct_df, metrics["count"], threshold, target_recall, sample_rows
    )
    vectors_per_task = max(
        metrics["count"] // get_shuffle_partitions(vectors.sparkSession),
        _MIN_VECTORS_PER_TILE,
    )
    matches = materialize(
        _verify_candidates(
            distinct_df, search, threshold, min(vectors_per_task, tile_vectors)
        )
    )

    edges = matches.where(F.col("node") != F.col("parent")).select("node", "parent")
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component_leaders(
        distinct_df.drop("label", "embedding"), edges
    ).join(link_counts, "node", "left")
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    results = materialize(components.select("key", "leader", n_links.alias("n_links")))
    component_id = F.coalesce("leader", "vec_id")
    return lookup(df.select("vec_id", "key"), {"key": results}, ["vec_id"]).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(search.recall).alias("index_recall"),
    )


def plan_search(
    distinct_df: DataFrame,
    num_vectors: int,
    threshold: float,
    target_recall: float,
    sample_rows: int,
) -> SearchPlan:
    """Fit the index on a sample of the distinct vectors and choose the number of probes.

    The probe count is first tuned to reach the target recall on worst-case pairs, generated by
    rotating sampled vectors until their cosine similarity equals the threshold. It is then doubled
    until it also reaches the target on the sampled vectors' true neighbours in the full dataset.
    """
    if not num_vectors:
        return SearchPlan(MultiIndex.fit(np.ones((1, 2)), 1), 1, 1.0)
    num_codewords = min(
        isqrt(num_vectors // _VECTORS_PER_CELL) + 1, max(sample_rows // 8, 1)
    )
    sample_size = (
        min(num_codewords * SAMPLES_PER_CODEWORD, sample_rows) + _HELD_OUT_VECTORS
    )
    # Prefilter by hash so the sort only processes a small multiple of the sample size.
    prefiltered_df = distinct_df.where(
        F.pmod("key.b", F.lit(ceil(num_vectors / (4 * sample_size + 64)))) == 0
    )
    sample = (
        prefiltered_df.orderBy("key")
        .limit(sample_size)
        .select("node", "label", "embedding")
        .toArrow()
    )
    _, vectors = max(_group_by_dimension(sample), key=lambda group: len(group[1]))

    # Use a holdout set: training vectors lie closer to their centroids and would inflate recall.
    holdout_size = min(_HELD_OUT_VECTORS, len(vectors) // 2)
    index = MultiIndex.fit(vectors[holdout_size:], num_codewords)
    anchors = np.resize(
        vectors[: max(holdout_size, 1)], (_HELD_OUT_VECTORS, vectors.shape[1])
    )
    queries = sample[: min(max(holdout_size, 1), _RECALL_QUERIES)]
    probes = index.probes_for(
        anchors, _rotate_randomly(anchors, threshold), target_recall
    )
    while True:
        recall = _measure_recall(distinct_df, queries, index, probes, threshold)
        if recall >= target_recall or probes == index.cells:
            return SearchPlan(index, probes, recall)
        probes = min(2 * probes, index.cells)


def _measure_recall(
    distinct_df: DataFrame,
    queries: pa.Table,
    index: MultiIndex,
    probes: int,
    threshold: float,
) -> float:
    """Return the fraction of the queries' true links that the search finds, or 1 if none exist."""
    queries_by_dim = {
        vectors.shape[1]: (
            rows.drop_columns("embedding"),
            vectors,
            index.nearest_cells(vectors, probes),
        )
        for rows, vectors in _group_by_dimension(queries)
    }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_true = num_found = 0
        for rows, vectors in (
            group for batch in batches for group in _group_by_dimension(batch)
        ):
            if vectors.shape[1] not in queries_by_dim:
                continue
            query_rows, query_vectors, query_cells = queries_by_dim[vectors.shape[1]]
            query_idx, match_idx = np.nonzero(query_vectors @ vectors.T >= threshold)
            is_link = (
                np.asarray(query_rows["label"])[query_idx]
                == np.asarray(rows["label"])[match_idx]
            )
            is_link &= (
                np.asarray(query_rows["node"])[query_idx]
                != np.asarray(rows["node"])[match_idx]
            )
            neighbours, inverse = np.unique(match_idx[is_link], return_inverse=True)
            cells = index.nearest_cells(vectors[neighbours], probes)
            query_idx = query_idx[is_link]
            offsets = run_offsets(query_idx)
            for start, end in zip(offsets, offsets[1:]):
                own_cells = query_cells[query_idx[start]]
                match_cells = cells[inverse[start:end]]
                forward = np.isin(match_cells[:, 0], own_cells)
                backward = (match_cells == own_cells[0]).any(axis=1)
                is_forward = index.looks_into(own_cells[0], match_cells[:, 0])
                num_found += int(np.where(is_forward, forward, backward).sum())
            num_true += len(query_idx)
        yield pa.record_batch({"true": [num_true], "met": [num_found]})

    counts = distinct_df.select("node", "label", "embedding").mapInArrow(
        count_links, "true long, met long"
    )
    num_true, num_found = counts.groupBy().sum().first()
    return num_found / num_true if num_true else 1.0


def _verify_candidates(
    distinct_df: DataFrame, search: SearchPlan, threshold: float, tile_vectors: int
) -> DataFrame:
    """Verify candidate pairs and return each linked ``node``'s ``links`` and ``parent`` per tile."""
    index, probes = search.index, search.probes

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in (
            group for batch in batches for group in _group_by_dimension(batch)
        ):
            cells = index.nearest_cells(vectors, probes)
            is_probed = index.looks_into(cells[:, :1], cells)
            offsets = np.append(0, is_probed.sum(axis=1).cumsum())
            yield rows.append_column("cells", to_lists(cells[is_probed], offsets))

    vectors_df = distinct_df.select("node", "copies", "label", "embedding")
    schema = StructType(
        [*vectors_df.schema, *StructType.fromDDL("cells array<bigint>")]
    )

    def get_grid_row(cell: Column) -> Column:
        return F.floor(cell / index.columns)

    probes_df = (
        materialize(vectors_df.mapInArrow(assign_cells, schema))
        .withColumns({"length": F.size("embedding"), "home": F.col("cells")[0]})
        .withColumn(
            "row", F.explode(F.array_distinct(F.transform("cells", get_grid_row)))
        )
        .withColumn(
            "cells", F.filter("cells", lambda cell: get_grid_row(cell) == F.col("row"))
        )
        .withColumn("resides", get_grid_row(F.col("home")) == F.col("row"))
    )

    # Tile (i, j) of a grid row compares query (visitor) bucket i with indexed (resident) bucket j.
    shard_keys = ("label", "length", "row")
    bucket_counts = probes_df.groupBy(*shard_keys).agg(
        F.ceil(F.count("*") / tile_vectors).alias("visitor_parts"),
        F.ceil(F.count_if("resides") / tile_vectors).alias("resident_parts"),
    )
    bucket_counts = materialize(bucket_counts.where(F.col("resident_parts") > 0))
    bucket_i, bucket_j = (
        F.pmod(F.xxhash64("node"), F.col(name)) for name in bucket_counts.columns[-2:]
    )
    all_i, all_j = (
        F.sequence(F.lit(0), F.col(name) - 1) for name in bucket_counts.columns[-2:]
    )
    query_tiles = F.transform(all_j, lambda j: F.array(bucket_i, j))
    indexed_tiles = F.when(
        F.col("resides"), F.transform(all_i, lambda i: F.array(i, bucket_j))
    )
    tiles = (
        lookup(probes_df, {shard_keys: bucket_counts}, ["node"], "inner")
        .withColumn(
            "tile",
            F.explode(F.array_union(query_tiles, F.coalesce(indexed_tiles, F.array()))),
        )
        .withColumn("cells", F.when(F.col("tile")[0] == bucket_i, F.col("cells")))
        .withColumn(
            "home",
            F.when(F.col("resides") & (F.col("tile")[1] == bucket_j), F.col("home")),
        )
    )
    partitioned_df = tiles.repartition(
        get_shuffle_partitions(distinct_df.sparkSession), *shard_keys, "tile"
    )
    verify = partial(_verify_tile, threshold=threshold)
    return partitioned_df.groupBy(*shard_keys, "tile").applyInArrow(
        lambda tile: verify(tile), "node bigint, links bigint, parent bigint"
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    # Sorting roots every star graph at its smallest node, which leaves few to merge later.
    tile = tile.sort_by("node")
    ((_, vectors),) = _group_by_dimension(tile)
    nodes = np.asarray(tile["node"])
    copies = np.asarray(tile["copies"])
    home_cells = np.asarray(tile["home"].fill_null(-1))
    cells, offsets = from_lists(tile["cells"])
    # A vector's cell list starts with its home cell if that cell is in this grid row.
    is_home_cell = np.zeros(len(cells), bool)
    is_home_cell[offsets[:-1][np.asarray(tile["resides"]) & (np.diff(offsets) > 0)]] = (
        True
    )

    link_counts = np.zeros(len(nodes), np.int64)
    probe_to_query = parent_indices(offsets)
    star_edges = [(probe_to_query[:0], probe_to_query[:0])]
    for cell in np.unique(home_cells[home_cells >= 0]):
        indexed = np.flatnonzero(home_cells == cell)
        probe_idx = np.flatnonzero(cells == cell)
        for chunk in np.array_split(
            probe_idx, len(probe_idx) * len(indexed) // _COSINES_PER_CHUNK + 1
        ):
            queries = probe_to_query[chunk]
            is_link = vectors[queries] @ vectors[indexed].T >= threshold
            # Pairs within one cell appear in both directions. Count each from the smaller node only.
            is_link &= ~is_home_cell[chunk, None] | (
                nodes[queries, None] < nodes[indexed]
            )
            if is_link.any():
                link_counts[queries] += is_link @ copies[indexed]
                link_counts[indexed] += copies[queries] @ is_link
                query_idx, match_idx = np.nonzero(is_link)
                star_edges.append(
                    contract_edges(queries[query_idx], indexed[match_idx])
                )

    children, leaders = contract_edges(*map(np.concatenate, zip(*star_edges)))
    parents = nodes.copy()
    parents[children] = nodes[leaders]
    return pa.table({"node": nodes, "links": link_counts, "parent": parents}).filter(
        link_counts > 0
    )


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the rows and their L2-normalized vectors for each embedding dimension."""
    dims = np.asarray(pc.list_value_length(rows["embedding"]))
    for dim in np.unique(dims):
        group = rows.filter(dims == dim)
        matrix = from_lists(group["embedding"])[0].astype(np.float64).reshape(-1, dim)
        # Scale by the largest magnitude first to avoid overflow or underflow in the norm.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield group, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rotate_randomly(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine similarity."""
    orthogonal = np.random.default_rng(0).normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal
