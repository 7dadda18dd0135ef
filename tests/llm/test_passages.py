import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import settings as session
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_words,
    split_lowercase_words,
    prose,
    split_words,
    with_conflicting_columns,
)
from tests.shuffled import measure_shuffle_bytes
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.chaining import GAP_COST, Anchor, compute_chain_scores, edit_distance
from tillhouse.llm.passages import PassageSearchConfig, remove_repeated_passages
from tillhouse.llm.surroundings import SeedContexts

POSITIONS = st.integers(0, 300)
SEQUENCES = st.lists(st.integers(0, 3), max_size=12)


def run_passage_dedup(spark, texts, search=PassageSearchConfig()):
    return sorted(
        remove_repeated_passages(documents(spark, enumerate(texts)), search).collect()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.builds(Anchor, POSITIONS, POSITIONS, st.integers(1, 20)), max_size=25)
)
def test_fenwick_tree_chain_scores_match_brute_force(anchors):
    anchors, expected = sorted(anchors), []
    for anchor in anchors:
        gains = [
            score
            - GAP_COST
            * (anchor.start - prev.end + anchor.source_start - prev.source_end)
            for prev, score in zip(anchors, expected)
            if prev.end <= anchor.start and prev.source_end <= anchor.source_start
        ]
        expected.append(anchor.length + max([0, *gains]))
    assert compute_chain_scores(anchors)[0] == pytest.approx(expected)


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_wavefront_edit_distance_matches_reference(seq_a, seq_b):
    row = [*range(len(seq_b) + 1)]
    for i, left in enumerate(seq_a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(seq_b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (left != right))
            )
    assert edit_distance(np.array(seq_a), np.array(seq_b)) == row[-1]


def test_dedup_keeps_first_occurrence_and_short_repeats(spark, as_on_a_cluster):
    long, short = prose(0, 50), prose(1, 49)
    suffixes = [f"y{i} {prose(i + 2, 60)} w{i} {short}\tz{i}" for i in range(80)]
    texts = [f"é{i}  x{i}\n{long}\n\n{suffix}" for i, suffix in enumerate(suffixes)]
    with session.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        first, *others = run_passage_dedup(spark, texts)
    assert (first.text, first.passages, first.removed_words) == (texts[0], [], 0)
    for i, row in enumerate(others, 1):
        assert row.text == f"é{i}  x{i}\n{suffixes[i]}"
        assert (row.passages, row.removed_words) == ([(2, 52, 0, 1.0)], 50)


def test_removes_edited_and_reordered_passages_but_keeps_low_similarity_text(spark):
    words = generate_words(0, 300)
    edited = list(words)
    for pos in range(280, 10, -25):
        edited[pos : pos + 1] = [[], ["other"], [edited[pos], "extra"]][pos % 3]
    dissimilar = [word if i % 30 < 18 else f"new{i}" for i, word in enumerate(words)]
    swapped = [*words[200:], *generate_words(1, 70), *map(str.upper, words[:100])]
    texts = [
        " ".join(seq) for seq in (words, ["head", *edited, "tail"], dissimilar, swapped)
    ]

    _, edited_row, dissimilar_row, swapped_row = run_passage_dedup(spark, texts)
    assert edited_row.text == "head tail"
    assert [match.similarity for match in edited_row.passages] == [
        pytest.approx(1 - 11 / 300)
    ]
    assert dissimilar_row.text == texts[2]
    assert swapped_row.text == prose(1, 70)


@pytest.mark.parametrize("seed", range(2))
def test_no_cross_document_duplicate_windows_remain_with_scattered_seeds(spark, seed):
    rng = random.Random(seed)
    search = PassageSearchConfig(min_words=24, seed_window=6)
    phrases = [prose(i, rng.randint(3, 16)) for i in range(7)] + [
        "la la la la la la la la"
    ]
    passage = generate_words(50, 30)
    # Spread the first occurrences of the passage's 5-grams across separate documents.
    texts = [
        f"{prose(100 + i, 20)} {' '.join(passage[i : i + 12])} end{i}"
        for i in range(19)
    ]
    texts += [f"a{i} {' '.join(passage)} b{i}" for i in range(2)]
    texts += [" ".join(rng.choices(phrases, k=rng.randint(1, 12))) for _ in range(150)]

    rows = run_passage_dedup(spark, texts, search)
    doc_id_by_window = {}
    assert [row.removed_words for row in rows[:21]] == [0] * 20 + [30]
    for row, text in zip(rows, texts):
        words = split_lowercase_words(text)
        removed = {i for match in row.passages for i in range(match.start, match.end)}
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert row.removed_words == len(removed)
        assert all(match.source_id < row.doc_id for match in row.passages)
        for start in range(len(words) - search.min_words + 1):
            if removed.isdisjoint(range(start, start + search.min_words)):
                window = tuple(words[start : start + search.min_words])
                assert doc_id_by_window.setdefault(window, row.doc_id) == row.doc_id


def test_detects_near_duplicate_when_fragments_occur_in_earlier_documents(spark):
    # Synthetic data: two fragments of a passage, the passage, and a copy with one word changed.
    words = generate_words(0, 81)
    edited = [*words[:40], "other", *words[41:]]
    rows = run_passage_dedup(
        spark, [" ".join(seq) for seq in (words[:49], words[32:], words, edited)]
    )
    assert [row.removed_words for row in rows] == [0, 0, 0, 81]
    assert rows[3].passages == [(0, 81, 2, pytest.approx(80 / 81))]


@pytest.mark.parametrize("hand_rows", [2048, 40])
def test_finds_source_among_many_earlier_partial_matches(spark, monkeypatch, hand_rows):
    monkeypatch.setattr("tillhouse.llm.passages._HAND_ROWS", hand_rows)
    # Synthetic data: each 49-word window occurs three times before the full passage and its copy.
    words = generate_words(0, 260)
    edited = list(words)
    for pos in range(240, 10, -20):
        edited[pos : pos + 1] = [[], ["other"], [edited[pos], "extra"]][pos % 3]
    fragments = [" ".join(words[max(end - 49, 0) : end]) for end in range(5, 305)] * 3
    texts = [f"a{i} {fragment} b{i}" for i, fragment in enumerate(fragments)]
    *others, copy = run_passage_dedup(
        spark, [*texts, " ".join(words), f"head {' '.join(edited)} tail"]
    )
    assert not any(row.passages for row in others)
    assert copy.text == "head tail"
    assert [match.source_id for match in copy.passages] == [len(texts)]


@pytest.mark.parametrize("seed", range(3))
def test_first_source_per_seed_occurrence_matches_all_pairs_alignment(seed):
    rng = random.Random(seed)
    contexts = SeedContexts(14, 0.8, 5)

    def generate_context():
        words = [word for word in range(1, rng.randint(1, 14)) if rng.random() > 0.12]
        return [word if rng.random() > 0.12 else rng.randint(1, 12) for word in words]

    def find_extensions(seq_a, seq_b):
        seq_a, seq_b = [-4, -3, -2, -1, *seq_a], [-4, -3, -2, -1, *seq_b]
        return [
            (i, j, edit_distance(np.array(seq_a[: i + 4]), np.array(seq_b[: j + 4])))
            for i, j in product(range(len(seq_a) - 3), range(len(seq_b) - 3))
            if seq_a[i : i + 4] == seq_b[j : j + 4]
        ]

    def is_similar(hit_a, hit_b):
        return any(
            5 + i + k >= 14 and 5 * (left_edits + right_edits) <= 5 + max(i + k, j + m)
            for (i, j, left_edits), (k, m, right_edits) in product(
                *map(find_extensions, hit_a, hit_b)
            )
        )

    hits = [(generate_context(), generate_context()) for _ in range(150)]
    texts = [[*left[::-1], *range(20, 25), *right] for left, right in hits]
    words = np.concatenate(texts).astype(np.uint32)
    offsets = lengths_to_offsets([*map(len, texts)])
    sides = contexts.sides(words, offsets, np.array([len(left) for left, _ in hits]))
    sources = {}
    for row, source, *_ in contexts.passages(sides, np.array([0, 150]), np.arange(150)):
        sources.setdefault(row, source)
    assert sources
    for row, hit in enumerate(hits):
        assert sources.get(row) == next(
            (i for i in range(row) if is_similar(hit, hits[i])), None
        )


def test_fully_removes_exact_quotation_of_near_duplicate(spark):
    # Synthetic data: originals, copies with word 100 changed, and quotations from the copies.
    texts = []
    for seed, (start, end) in enumerate(
        [(52, 104), (51, 101), (30, 101), (30, 102), (99, 170)]
    ):
        words = generate_words(seed, 200)
        edited = [*words[:100], "other", *words[101:]]
        texts += [
            " ".join(seq)
            for seq in (words, edited, ["head", *edited[start:end], "tail"])
        ]
    rows = run_passage_dedup(spark, texts)
    assert [row.text for row in rows[0::3]] == texts[0::3]
    assert [row.text for row in rows[1::3]] == [""] * 5
    assert [row.text for row in rows[2::3]] == ["head tail"] * 5


def test_handles_edge_case_texts_and_null_or_duplicate_ids(spark):
    long = prose(0, 60_000)
    shared = prose(1)
    self_repeat = f"{prose(2)} {prose(2)}"
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long),
        (21, self_repeat),
        (None, shared),
        (None, shared),
    ]
    unchanged += [(30, shared), (30, shared), (30, f"{shared} again")]
    changed = [
        (40, f"{long} x"),
        (41, f"{shared} x"),
        (41, f"{shared} x"),
        (41, f"x {shared} "),
    ]
    docs = with_conflicting_columns(
        documents(spark, unchanged + changed), "passages", "removed_words"
    )
    rows = remove_repeated_passages(docs).collect()
    expected = unchanged + [(doc_id, "x") for doc_id, _ in changed]
    assert sorted(((r.doc_id, r.text) for r in rows), key=str) == sorted(
        expected, key=str
    )
    assert_columns_preserved(rows)


def test_does_not_shuffle_words_of_documents_without_duplicates(spark):
    # Synthetic data: random numbers as words, with a duplicate of the first text appended.
    rng = random.Random(1)
    texts = [" ".join(map(str, rng.choices(range(1000), k=2000))) for _ in range(100)]
    texts.append(texts[0])
    rows = []
    search = PassageSearchConfig(seed_window=40)
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: rows.extend(run_passage_dedup(spark, texts, search))
        )
    assert [row.removed_words for row in rows] == [0] * 100 + [2000]
    assert shuffle_bytes < 2.5 * sum(map(len, texts))
