"""Passage-level deduplication: remove exact and near duplicates of passages in earlier documents.

1. Seeds are the minimizers among a text's word k-mers (Schleimer et al., "Winnowing", 2003).
2. Each seed is joined to its first occurrence, so a passage in n documents costs n matches.
3. A document's matches with each source are chained, and the chains aligned (see ``chaining``).
4. Chaining can miss a passage whose seeds first occur in several different documents. So wherever
   all seeds are shared and nothing was found, every minimum-length window is compared exactly.
   No such window remains in two documents. Windows around the edits of an aligned passage are
   included as sources, since a later document may quote the edited words.
5. Both steps can miss an edited passage. So if a seed is still uncovered, and an earlier document
   contains it together with a nearby seed, its context is compared with that of all its earlier
   occurrences to find a similar passage (see ``surroundings``).

Word comparison ignores ASCII case. The document with the smallest id keeps a passage. Duplicates
within a single document are not removed.

Edge cases: null and short texts, and rows with a null id, are returned unchanged. Rows with the
same id are never each other's source, and identical rows get identical results. Input columns with
the same names as the added columns are overwritten.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillhouse.llm.arrays import (
    from_blobs,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    concat_ranges,
    to_blobs,
    to_lists,
    window_hashes,
)
from tillhouse.llm.chaining import Anchor, align_chain, find_chains
from tillhouse.llm.expressions import unpack_row
from tillhouse.llm.surroundings import SeedContexts
from tillhouse.llm.words import SplitTexts, iter_text_blocks
from tillhouse.operators.in_place import filter_in_place
from tillhouse.operators.lookup import lookup
from tillhouse.session import freeing_shuffles, get_shuffle_partitions
from tillhouse.storage.scratch import materialize, materialize_with_cleanup

PASSAGE_SCHEMA = "struct<start: int, end: int, source_id: bigint, similarity: double>"

# A text is keyed by its id and a content hash, which distinguishes rows that share an id.
_TEXT_KEY = ("doc_id", "variant")
_SOURCE_KEY = ("source_id", "source_variant")

_SEED_GROUP_KEY = ("seed", "meeting")

_CHAINS_SCHEMA = (
    "doc_id bigint, variant int, source_id bigint, source_variant int,"
    " low int, high int, anchors binary"
)

_PAIRS_SCHEMA = (
    "doc_id bigint, variant int, seed bigint, position int, is_open boolean,"
    " next_seed bigint, next_position int, next_is_open boolean"
)

_SEEDS_SCHEMA = "array<struct<seed: bigint, position: int>>"

# Seeds are sharded by hash into these columns, so only one shard's shuffle is on disk at a time.
_SEED_SHARD_COLUMNS = ("seeds_0", "seeds_1", "seeds_2")

_BLOCK_BYTES = 2 << 20

# To limit skew, a frequent seed's occurrences are hashed into buckets of about this many rows.
# Each pair of buckets is compared within one task.
_HAND_ROWS = 2048


@dataclass(frozen=True)
class PassageSearchConfig:
    """Thresholds for duplicate passages, and seed density settings.

    Every window of ``seed_window`` consecutive k-mers of ``seed_words`` words contains a seed.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 5
    seed_window: int = 10

    def __post_init__(self) -> None:
        if self.min_words < self.seed_words + self.seed_window - 1:
            raise ValueError(
                "a passage of min_words must be long enough to hold a seed"
            )

    @property
    def least_span(self) -> int:
        """Minimum span worth aligning, in words. Chance matches and common phrases are shorter."""
        return self.min_words // 3


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text``, and add ``passages`` and ``removed_words``.

    Each passage has ``start`` and ``end`` as zero-based word offsets into the original text, the
    ``source_id`` of an earlier document that contains it, and its ``similarity`` to that source.
    Passages with different sources may overlap.
    """
    key_columns = [F.col("doc_id").cast("long"), F.hash("text").alias("variant")]
    spark = docs.sparkSession
    texts = docs.select(*key_columns, "text")
    with freeing_shuffles(spark):
        passages = materialize_with_cleanup(spark, partial(_find, texts, search))
    rows = docs.select(
        *key_columns, "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    rows = rows.join(passages, list(_TEXT_KEY), "left").select(
        "row", "text", "passages"
    )
    schema = StructType([*rows.schema, *StructType.fromDDL("removed_words bigint")])
    return unpack_row(
        rows.mapInArrow(_remove_passages_from_batches, schema),
        text=F.col("text"),
        passages=F.coalesce("passages", F.array()),
        removed_words=F.col("removed_words"),
    )


def compute_minimizers(
    words: np.ndarray, offsets: np.ndarray, search: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seed hashes for a batch of texts, and their positions in ``words``."""
    window = search.seed_window
    hashes = window_hashes(words, search.seed_words)
    # The low bits locate the minimum in its window, and keep seeds sparse in runs of equal k-mers.
    tagged = hashes << np.uint64(16) | np.arange(
        len(hashes), dtype=np.uint64
    ) % np.uint64(window)
    minima = tagged[: max(len(tagged) - window + 1, 0)].copy()
    for shift in range(1, window):
        np.minimum(minima, tagged[shift : shift + len(minima)], out=minima)
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - search.seed_words - window + 2, 0)
    )
    positions = (
        starts + ((minima[starts] & np.uint64(0xFFFF)).view(np.int64) - starts) % window
    )
    positions = positions[run_offsets(positions)[:-1]]
    return hashes[positions].view(np.int64), positions


def _find(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Find the duplicate ``passages`` in each text, omitting texts that have none."""
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    texts = texts.where(F.col("doc_id").isNotNull()).dropDuplicates(list(_TEXT_KEY))
    words = materialize(
        texts.mapInArrow(_tokenize_batches, "doc_id bigint, variant int, words binary")
    )

    matches = materialize_with_cleanup(
        texts.sparkSession, partial(_find_seed_matches, words, search)
    )
    sorted_matches = (
        matches.drop("seed")
        .repartition(num_partitions, *_TEXT_KEY)
        .sortWithinPartitions(*_TEXT_KEY)
    )
    candidates = materialize(
        sorted_matches.mapInArrow(
            partial(_chain_matches, search=search), _CHAINS_SCHEMA
        )
    )

    # Shuffle only the slice of the source around each chain to the text that may duplicate it.
    chains = candidates.where(F.col("source_id") != F.col("doc_id"))
    source_slice = F.substring(
        "words", 4 * F.col("low") + 1, 4 * (F.col("high") - F.col("low"))
    )
    sources = _filter_words_by_text(
        words, chains.select(*_SOURCE_KEY).toDF(*_TEXT_KEY)
    ).toDF(*_SOURCE_KEY, "words")
    chains_with_source = lookup(chains, {_SOURCE_KEY: sources}, _TEXT_KEY, "inner")
    candidate = F.struct("source_id", "low", "high", "anchors", "words")
    candidates_by_text = materialize(
        chains_with_source.withColumn("words", source_slice)
        .unionByName(
            candidates.where(F.col("source_id") == F.col("doc_id")),
            allowMissingColumns=True,
        )
        .groupBy(*_TEXT_KEY)
        .agg(F.collect_list(candidate).alias("leads"))
    )
    passages_type = to_arrow_type(DataType.fromDDL(f"array<{PASSAGE_SCHEMA}>"))
    aligned = materialize(
        _with_words(words, candidates_by_text).mapInArrow(
            partial(_align_passages, search=search, passages_type=passages_type),
            f"doc_id bigint, variant int, passages array<{PASSAGE_SCHEMA}>, seeds {_SEEDS_SCHEMA},"
            f" edited_seeds {_SEEDS_SCHEMA}",
        )
    )

    # Windows that start less than one window length apart overlap, and are merged into one passage.
    merged_span = F.struct(
        F.min("position"), F.max("position") + search.min_words, "source_id", F.lit(1.0)
    )
    exact_matches = (
        _match_first_occurrences(
            aligned, sources=aligned.select(*_TEXT_KEY, F.inline("edited_seeds"))
        )
        .where(F.col("source_id") != F.col("doc_id"))
        .groupBy(*_TEXT_KEY, "source_id", F.floor(F.col("position") / search.min_words))
        .agg(merged_span.cast(PASSAGE_SCHEMA).alias("passage"))
        .select(*_TEXT_KEY, "passage")
    )
    passages = aligned.select(*_TEXT_KEY, F.explode("passages").alias("passage")).union(
        exact_matches
    )
    passages = materialize(passages)

    find_unresolved = partial(
        _find_unresolved_seeds, matches, _group_passages_by_text(passages), search
    )
    occurrences = materialize_with_cleanup(texts.sparkSession, find_unresolved)
    return _group_passages_by_text(
        passages.union(_find_passages_around_seeds(occurrences, words, search))
    )


def _group_passages_by_text(found: DataFrame) -> DataFrame:
    return found.groupBy(*_TEXT_KEY).agg(F.collect_list("passage").alias("passages"))


def _filter_words_by_text(words: DataFrame, texts: DataFrame) -> DataFrame:
    """Filter ``words`` to the given texts, so that a later join does not shuffle the rest."""
    return filter_in_place(
        words, lambda df: df.join(texts, list(_TEXT_KEY), "left_semi")
    )


def _with_words(words: DataFrame, texts: DataFrame) -> DataFrame:
    return _filter_words_by_text(words, texts).join(texts, list(_TEXT_KEY))


def _find_seed_matches(words: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Extract seeds and match them to their first occurrences, one shard at a time."""
    schema = ", ".join(
        [
            "doc_id bigint, variant int",
            *(f"{s} {_SEEDS_SCHEMA}" for s in _SEED_SHARD_COLUMNS),
        ]
    )
    seeds_by_text = materialize(
        words.mapInArrow(partial(_extract_seeds, search=search), schema)
    )
    shards = (
        seeds_by_text.select(*_TEXT_KEY, F.col(name).alias("seeds"))
        for name in _SEED_SHARD_COLUMNS
    )
    return reduce(
        DataFrame.union,
        [materialize(_match_first_occurrences(shard)) for shard in shards],
    )


def _match_first_occurrences(
    seeds_by_text: DataFrame, sources: DataFrame | None = None
) -> DataFrame:
    """Join each occurrence of a seed shared by multiple documents to its first occurrence.

    Rows in ``sources`` can count as the first occurrence, but are not returned themselves.
    """
    seeds = seeds_by_text.select(*_TEXT_KEY, F.inline("seeds"))
    occurrences = seeds if sources is None else seeds.union(sources)
    seed_stats = occurrences.groupBy("seed").agg(
        F.min(F.struct(*_TEXT_KEY, "position")).alias("first"),
        F.max("doc_id").alias("last"),
    )
    shared_seeds = seed_stats.where(F.col("first.doc_id") != F.col("last")).select(
        "seed", "first.*"
    )
    shared_seeds = materialize(
        shared_seeds.toDF("seed", *_SOURCE_KEY, "source_position")
    )
    return lookup(seeds, {"seed": shared_seeds}, [*_TEXT_KEY, "position"], "inner")


def _find_unresolved_seeds(
    matches: DataFrame, found: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find the seed occurrences that may belong to an undetected passage or to its source.

    An occurrence is unresolved (``is_open``) if an earlier document contains the seed and no
    passage covers it. Every chain contains a seed pair (see ``_find_seed_pair_indices``), so only
    occurrences of pairs with an unresolved seed are needed.
    """

    def covers_seed(passage: Column) -> Column:
        return F.col("position").between(
            passage["start"], passage["end"] - search.seed_words
        )

    def partition_by_text(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, *_TEXT_KEY).sortWithinPartitions(
            *_TEXT_KEY, "position"
        )

    num_partitions = get_shuffle_partitions(matches.sparkSession)
    occurrence_key = [*_TEXT_KEY, "position"]
    is_later = F.col("source_id") != F.col("doc_id")
    is_unresolved = is_later & ~F.coalesce(
        F.exists("passages", covers_seed), F.lit(False)
    )
    seeds = materialize(
        matches.join(found, list(_TEXT_KEY), "left").select(
            *occurrence_key,
            "seed",
            is_later.alias("is_later"),
            is_unresolved.alias("is_open"),
        )
    )
    later_seeds = partition_by_text(seeds.where("is_later"))
    candidate_seeds = later_seeds.mapInArrow(
        partial(_select_open_pair_seeds, search=search), "seed bigint"
    ).distinct()
    seeds = lookup(
        seeds, {"seed": materialize(candidate_seeds)}, occurrence_key, "inner"
    )
    pairs = materialize(
        partition_by_text(seeds).mapInArrow(
            partial(_build_seed_pairs, search=search), _PAIRS_SCHEMA
        )
    )

    pair_key = ("seed", "next_seed")
    has_unresolved = F.col("is_open") | F.col("next_is_open")
    pair_stats = pairs.groupBy(*pair_key).agg(
        F.min("doc_id").alias("first"),
        F.max(F.when(has_unresolved, F.col("doc_id"))).alias("last"),
    )
    shared_pairs = materialize(pair_stats.where(F.col("first") < F.col("last")))
    fields = ("seed", "position", "is_open")
    pair_seeds = F.array(
        F.struct(*fields), F.struct(*(F.col(f"next_{f}").alias(f) for f in fields))
    )
    return (
        lookup(pairs, {pair_key: shared_pairs}, occurrence_key, "inner")
        .where(F.col("doc_id") <= F.col("last"))
        .select(*_TEXT_KEY, "first", F.inline(pair_seeds))
        .groupBy(*occurrence_key, "seed")
        .agg(
            F.max(F.col("is_open") & (F.col("doc_id") > F.col("first"))).alias(
                "is_open"
            )
        )
    )


def _find_passages_around_seeds(
    occurrences: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return a ``passage`` for each unresolved seed whose context matches an earlier occurrence."""
    seed_contexts = SeedContexts(
        search.min_words, search.min_similarity, search.seed_words
    )
    num_buckets = F.greatest(F.ceil(F.count("*") / _HAND_ROWS), F.lit(2)).cast("int")
    bucket_counts = occurrences.groupBy("seed").agg(
        num_buckets.alias("hands"), F.max("is_open").alias("is_asked")
    )
    bucket_counts = materialize(bucket_counts.where("is_asked").drop("is_asked"))
    occurrences_by_text = (
        lookup(occurrences, {"seed": bucket_counts}, [*_TEXT_KEY, "position"], "inner")
        .groupBy(*_TEXT_KEY)
        .agg(
            F.collect_list(F.struct("seed", "position", "is_open", "hands")).alias(
                "places"
            )
        )
    )

    start = F.greatest(F.col("position") - seed_contexts.reach, F.lit(0))
    end = F.col("position") + search.seed_words + seed_contexts.reach
    bucket = F.pmod(F.hash(*_TEXT_KEY, "position"), F.col("hands"))
    other_buckets = F.array_remove(F.sequence(F.lit(0), F.col("hands") - 1), bucket)
    bucket_pair_id = F.least(bucket, "other").cast("long") * F.col(
        "hands"
    ) + F.greatest(bucket, "other")
    context_rows = (
        _with_words(words, materialize(occurrences_by_text))
        .select(*_TEXT_KEY, "words", F.inline("places"))
        .withColumn("words", F.substring("words", 4 * start + 1, 4 * (end - start)))
        .withColumn("other", F.explode(other_buckets))
        .select(
            "seed",
            bucket_pair_id.alias("meeting"),
            *_TEXT_KEY,
            "position",
            "is_open",
            "words",
        )
        .repartition(get_shuffle_partitions(occurrences.sparkSession), *_SEED_GROUP_KEY)
        .sortWithinPartitions(*_SEED_GROUP_KEY, *_TEXT_KEY, "position")
    )
    schema = StructType.fromDDL(f"doc_id bigint, variant int, passage {PASSAGE_SCHEMA}")
    compare = partial(
        _compare_seed_contexts, around=seed_contexts, row_type=to_arrow_type(schema)
    )
    return context_rows.mapInArrow(compare, schema)


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        tokenized = SplitTexts.of(pc.ascii_lower(block["text"]))
        words = tokenized.hashes().astype(np.uint32)
        yield block.select(_TEXT_KEY).append_column(
            "words", to_blobs(words, tokenized.offsets)
        )


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, offsets = from_blobs(batch["words"], np.uint32)
        hashes, positions = compute_minimizers(words, offsets, search)
        batch = batch.select(_TEXT_KEY)
        shard_ids = hashes % len(_SEED_SHARD_COLUMNS)
        for shard_id, name in enumerate(_SEED_SHARD_COLUMNS):
            in_shard = shard_ids == shard_id
            batch = batch.append_column(
                name, _build_seed_lists(hashes[in_shard], positions[in_shard], offsets)
            )
        yield batch


def _build_seed_lists(
    hashes: np.ndarray, batch_positions: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build one seed list per text from ascending positions in the batch's concatenated words."""
    seed_offsets = np.searchsorted(batch_positions, offsets)
    positions = (
        batch_positions - np.repeat(offsets[:-1], np.diff(seed_offsets))
    ).astype(np.int32)
    return to_lists(
        pa.StructArray.from_arrays([hashes, positions], ["seed", "position"]),
        seed_offsets,
    )


def _chain_matches(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Convert seed matches, sorted by text, into candidate passages.

    A chain candidate has ``anchors`` and needs the source's words from ``low`` to ``high``. A
    candidate whose source is the text itself marks a span in which all seeds are shared.
    """
    types = [pa.int64(), pa.int32()] * 2 + [pa.int32(), pa.int32(), pa.binary()]
    for matches in _rebatch_by_key(batches, _TEXT_KEY):
        columns = {name: np.asarray(matches[name]) for name in matches.schema.names}
        texts = parent_indices(_group_offsets(columns, _TEXT_KEY))
        if candidates := [
            *_find_seed_chains(columns, texts, search),
            *_find_exact_match_spans(columns, texts, search),
        ]:
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*candidates), types)
            ]
            yield pa.record_batch(
                arrays, names=[*_TEXT_KEY, *_SOURCE_KEY, "low", "high", "anchors"]
            )


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: tuple[str, ...]
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` so that no key is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = _group_offsets(
            {name: np.asarray(batch[name]) for name in key}, key
        )[-2]
        if last_group_start:
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _group_offsets(
    columns: dict[str, np.ndarray], key_names: tuple[str, ...], is_boundary=False
) -> np.ndarray:
    """Return the offsets of runs of equal keys, also splitting wherever ``is_boundary`` is set."""
    for name in key_names:
        is_boundary = is_boundary | (columns[name][1:] != columns[name][:-1])
    return np.concatenate(
        [[0], np.flatnonzero(is_boundary) + 1, [len(is_boundary) + 1]]
    )


def _find_seed_chains(
    matches: dict[str, np.ndarray], texts: np.ndarray, search: PassageSearchConfig
) -> Iterator[tuple]:
    diagonal = matches["source_position"] - matches["position"]
    matches = {**matches, "text": texts, "diagonal": diagonal}
    pair_key = ("text", *_SOURCE_KEY)
    order = np.lexsort(
        [matches[name] for name in reversed((*pair_key, "diagonal", "position"))]
    )
    matches = {name: column[order] for name, column in matches.items()}

    # Merge consecutive seeds on the same diagonal into one anchor.
    position = matches["position"]
    offsets = _group_offsets(
        matches, (*pair_key, "diagonal"), np.diff(position) > search.seed_window
    )
    first_seeds = {name: column[offsets[:-1]] for name, column in matches.items()}
    ends = position[offsets[1:] - 1] + search.seed_words
    anchors = np.stack(
        [
            first_seeds["position"],
            first_seeds["source_position"],
            ends - first_seeds["position"],
        ],
        1,
    )

    min_span, offsets = search.least_span, _group_offsets(first_seeds, pair_key)
    span = np.maximum.reduceat(ends, offsets[:-1]) - np.minimum.reduceat(
        anchors[:, 0], offsets[:-1]
    )
    is_cross_document = (first_seeds["source_id"] != first_seeds["doc_id"])[
        offsets[:-1]
    ]
    for group in np.flatnonzero(is_cross_document & (span >= min_span)):
        start, end = offsets[group : group + 2]
        key_values = [
            int(first_seeds[name][start]) for name in (*_TEXT_KEY, *_SOURCE_KEY)
        ]
        group_anchors = [Anchor(*row) for row in anchors[start:end].tolist()]
        for chain in find_chains(group_anchors, max_gap=search.min_words):
            if chain[-1].end - chain[0].start >= min_span:
                low = max(chain[0].source_start - 2 * search.min_words, 0)
                high = chain[-1].source_end + 2 * search.min_words
                yield *key_values, low, high, (np.array(chain) - [0, low, 0]).astype(
                    "<i4"
                ).tobytes()


def _find_exact_match_spans(
    matches: dict[str, np.ndarray], texts: np.ndarray, search: PassageSearchConfig
) -> Iterator[tuple]:
    """Yield spans that may be exact duplicates: those with a shared seed in every k-mer window."""
    order = np.lexsort([matches["position"], texts])
    position = matches["position"][order]
    padding = search.seed_window - 1
    offsets = _group_offsets(
        {"text": texts}, ("text",), np.diff(position) > search.seed_window
    )
    starts = np.maximum(position[offsets[:-1]] - padding, 0)
    ends = position[offsets[1:] - 1] + padding + search.seed_words
    for run in np.flatnonzero(ends - starts >= search.min_words):
        key_values = [int(matches[name][offsets[run]]) for name in _TEXT_KEY]
        yield *key_values, *key_values, int(starts[run]), int(ends[run]), None


def _align_passages(
    batches: Iterator[pa.RecordBatch],
    search: PassageSearchConfig,
    passages_type: pa.DataType,
) -> Iterator[pa.RecordBatch]:
    """Align each text's chains, and emit candidate windows not fully covered as new ``seeds``.

    ``edited_seeds`` holds the candidate windows covered by the aligned passages, excluding those
    known to appear verbatim in a source.
    """
    window_tail = search.min_words - 1
    for batch in batches:
        words, offsets = from_blobs(batch["words"], np.uint32)
        (is_candidate, is_uncovered, is_window_start, is_verbatim), results = (
            np.zeros((4, len(words)), bool),
            [],
        )
        for start, end, candidates in zip(offsets, offsets[1:], batch["leads"]):
            target, candidate_mask, passages = (
                words[start:end],
                is_candidate[start:end],
                [],
            )
            exact_spans = []
            for candidate in candidates.as_py():
                if candidate["anchors"] is None:
                    candidate_mask[candidate["low"] : candidate["high"]] = True
                    is_window_start[start:end][
                        candidate["low"] : candidate["high"] - window_tail
                    ] = True
                    continue
                rows = (
                    np.frombuffer(candidate["anchors"], "<i4").reshape(-1, 3).tolist()
                )
                source, chain = np.frombuffer(candidate["words"], np.uint32), [
                    Anchor(*r) for r in rows
                ]
                for passage in align_chain(
                    target, source, chain, search.min_words, search.min_similarity
                ):
                    passages.append(
                        {**passage._asdict(), "source_id": candidate["source_id"]}
                    )
                exact_spans += [
                    (a.start, a.end)
                    for a in chain
                    if a.length > window_tail
                    and np.array_equal(
                        target[a.start : a.end], source[a.source_start : a.source_end]
                    )
                ]
            exact_spans += [
                (p["start"], p["end"]) for p in passages if p["similarity"] == 1
            ]
            for low, high in exact_spans:
                is_verbatim[start + low : start + high - window_tail] = True
            is_uncovered[start:end] = candidate_mask
            for passage in passages:
                is_uncovered[start + passage["start"] : start + passage["end"]] = False
            results.append(passages)

        hashes, starts, is_unresolved = _hash_candidate_windows(
            words, offsets, is_candidate, is_uncovered, search.min_words
        )
        is_edited = ~is_unresolved & is_window_start[starts] & ~is_verbatim[starts]
        batch = batch.select(_TEXT_KEY).append_column(
            "passages", pa.array(results, passages_type)
        )
        for name, mask in (("seeds", is_unresolved), ("edited_seeds", is_edited)):
            batch = batch.append_column(
                name, _build_seed_lists(hashes[mask], starts[mask], offsets)
            )
        yield batch


def _hash_candidate_windows(
    words: np.ndarray,
    offsets: np.ndarray,
    is_candidate: np.ndarray,
    is_uncovered: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the windows that consist entirely of candidate words.

    Return their hashes, their start positions, and whether each contains an uncovered word.
    """
    positions = np.flatnonzero(is_candidate)
    hashes = window_hashes(words[positions], width).view(np.int64)
    starts = positions[: len(hashes)]
    ends = positions[width - 1 :] + 1
    in_one_text = ends <= offsets[np.searchsorted(offsets, starts, "right")]
    uncovered_cumsum = lengths_to_offsets(is_uncovered)
    is_contiguous = in_one_text & (ends - starts == width)
    is_unresolved = uncovered_cumsum[ends] > uncovered_cumsum[starts]
    return hashes[is_contiguous], starts[is_contiguous], is_unresolved[is_contiguous]


def _find_seed_pair_indices(
    seeds: pa.Table, search: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of seed pairs. ``seeds`` must be sorted by text and position.

    A pair covers at least the minimum chain span, and exceeds it by at most the maximum chain gap.
    """
    text_indices = parent_indices(
        _group_offsets({name: np.asarray(seeds[name]) for name in _TEXT_KEY}, _TEXT_KEY)
    )
    sort_keys = (text_indices << 32) + np.asarray(seeds["position"])
    min_distance = max(search.least_span - search.seed_words, 0)
    starts = np.searchsorted(sort_keys, sort_keys + min_distance)
    ends = np.searchsorted(
        sort_keys, sort_keys + min_distance + search.seed_words + search.min_words
    )
    return np.repeat(np.arange(len(sort_keys)), ends - starts), concat_ranges(
        starts, ends - starts
    )


def _select_open_pair_seeds(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds of all pairs in which at least one seed is unresolved."""
    for seeds in _rebatch_by_key(batches, _TEXT_KEY):
        pairs = np.stack(_find_seed_pair_indices(seeds, search))
        rows = pairs[:, np.asarray(seeds["is_open"])[pairs].any(0)]
        yield pa.record_batch({"seed": np.unique(np.asarray(seeds["seed"])[rows])})


def _build_seed_pairs(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    fields = ("seed", "position", "is_open")
    for seeds in _rebatch_by_key(batches, _TEXT_KEY):
        rows, next_rows = _find_seed_pair_indices(seeds, search)
        pairs = seeds.select([*_TEXT_KEY, *fields]).take(rows)
        for name in fields:
            pairs = pairs.append_column(f"next_{name}", seeds[name].take(next_rows))
        yield from pairs.to_batches()


def _compare_seed_contexts(
    batches: Iterator[pa.RecordBatch], around: SeedContexts, row_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    """Compare seed contexts, sorted by seed, bucket pair and text, and yield matching passages."""
    slices = (
        b[i : i + _HAND_ROWS] for b in batches for i in range(0, len(b), _HAND_ROWS)
    )
    for occurrences in _rebatch_by_key(slices, _SEED_GROUP_KEY):
        columns = {
            name: np.asarray(occurrences[name])
            for name in (*_SEED_GROUP_KEY, *_TEXT_KEY, "position")
        }
        group_offsets = _group_offsets(columns, _SEED_GROUP_KEY)
        doc_offsets = _group_offsets(columns, (*_SEED_GROUP_KEY, "doc_id"))
        num_earlier = (
            doc_offsets[parent_indices(doc_offsets)]
            - group_offsets[parent_indices(group_offsets)]
        )
        num_earlier *= np.asarray(occurrences["is_open"])
        words, offsets = from_blobs(occurrences["words"], np.uint32)
        contexts = around.sides(
            words, offsets, np.minimum(columns["position"], around.reach)
        )
        ids, variants, positions = (
            columns[name].tolist() for name in (*_TEXT_KEY, "position")
        )
        passages = []
        for row, source, words_before, words_after, similarity in around.passages(
            contexts, group_offsets, num_earlier
        ):
            start = positions[row] - words_before
            end = positions[row] + around.seed_words + words_after
            passages.append(
                (ids[row], variants[row], (start, end, ids[source], similarity))
            )
        if passages:
            yield pa.RecordBatch.from_struct_array(pa.array(passages, row_type))


def _remove_passages_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        texts = block["text"].cast(pa.large_binary()).to_pylist()
        merged_passages = [
            spans and _merge_passages(spans) for spans in block["passages"].to_pylist()
        ]
        removed_words = np.zeros(len(block), np.int64)
        for row, passages in enumerate(merged_passages):
            if passages:
                texts[row], removed_words[row] = _remove_passages(texts[row], passages)
        yield pa.record_batch(
            {
                "row": block["row"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "passages": pa.array(merged_passages, block["passages"].type),
                "removed_words": removed_words,
            }
        )


def _merge_passages(passages: list[dict]) -> list[dict]:
    """Sort passages, drop those contained in another, and merge overlaps with the same source."""
    merged: list[dict] = []
    passages.sort(
        key=lambda p: (p["start"], -p["end"], p["source_id"], -p["similarity"])
    )
    for passage in passages:
        previous = merged[-1] if merged else {"end": 0}
        if passage["end"] <= previous["end"]:
            continue
        if (
            passage["start"] < previous["end"]
            and passage["source_id"] == previous["source_id"]
        ):
            previous.update(
                end=passage["end"],
                similarity=min(previous["similarity"], passage["similarity"]),
            )
        else:
            merged.append(passage)
    return merged


def _remove_passages(text: bytes, passages: list[dict]) -> tuple[bytes, int]:
    """Remove passages and their trailing whitespace. Return the text and the removed word count."""
    text_bytes = np.frombuffer(text, np.uint8)
    is_space = (text_bytes == 32) | ((text_bytes >= 9) & (text_bytes <= 13))
    word_starts = np.flatnonzero(
        ~is_space & np.append(True, is_space[:-1])
    ).tolist() + [len(text)]
    chunks = [text[: word_starts[0]]]
    cursor = 0
    removed_words = 0
    for passage in passages:
        start = max(passage["start"], cursor)
        chunks.append(text[word_starts[cursor] : word_starts[start]])
        cursor = passage["end"]
        removed_words = removed_words + passage["end"] - start
    suffix = text[word_starts[cursor] :]
    return (
        b"".join(chunks) + suffix if suffix else b"".join(chunks).rstrip()
    ), removed_words
