import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    split_lowercase_words,
    with_conflicting_columns,
)
from tillhouse.llm import ngram_counts
from tillhouse.llm.hash_arrays import MemoryMappedTable, write_shard
from tillhouse.llm.language_model import FALLBACK_DISCOUNTS, KneserNeyModel
from tillhouse.llm.ngram_counts import NgramCounts


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the textbook Kneser-Ney model."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.vocabulary = {ngram[-1] for ngram in counts}
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            discounts = [0]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                discounts = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[length] = [
                0,
                *(discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = [" start"] * (self.order - 1) + split_lowercase_words(text) + [" end"]
        return zip(*(tokens[shift:] for shift in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.vocabulary) + 1)
        backoff_prob = self.probability(ngram[1:])
        successors = self.followers.get(ngram[:-1])
        if not successors:
            return backoff_prob
        discount = self.discounts[len(ngram)]
        count = successors.get(ngram[-1], 0)
        backoff_mass = sum(
            discount[min(word_count, 3)] for word_count in successors.values()
        )
        return (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            successors.values()
        )

    def score(self, text):
        return sum(log10(self.probability(ngram)) for ngram in self.ngrams(text))


def chatter(seed, length=40):
    """Generate synthetic text from a first-order Markov chain."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(length):
        word_id = (word_id % 7 * 31 + int(rng.paretovariate(0.6))) % 900
        words.append(f"W{word_id}")
    return " ".join(words)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_texts = [*map(chatter, range(200)), *EDGE_CASE_TEXTS, chatter(0), chatter(0)]
    texts = [
        *map(chatter, range(190, 215)),
        *EDGE_CASE_TEXTS,
        "never seen W1",
        chatter(999, 3_000),
    ]
    reference = ReferenceKneserNey(train_texts, order)
    model_dir = str(tmp_path / "model")
    assert reference.discounts[order][1:] != list(FALLBACK_DISCOUNTS)

    KneserNeyModel.train(
        documents(spark, enumerate(train_texts)), model_dir, order, tokens_per_shard=900
    )
    docs = with_conflicting_columns(documents(spark, enumerate(texts)), "score")
    rows = sorted(KneserNeyModel.load(spark, model_dir).score(docs).collect())
    assert [row.score for row in rows] == pytest.approx(
        [*map(reference.score, texts)], rel=1e-10
    )
    assert [row.n_tokens for row in rows] == [
        len(split_lowercase_words(text)) + 1 for text in texts
    ]
    assert_columns_preserved(rows)
    if order > 1:
        assert rows[-1].score > 0.85 * rows[-1].unigram_score


def test_reference_probabilities_sum_to_one_for_any_context():
    reference = ReferenceKneserNey([*map(chatter, range(60))], 3)
    for context in [
        (" start", " start"),
        ("w1", "w32"),
        ("unknown", "w1"),
        ("w1", "unknown"),
    ]:
        words = [*reference.vocabulary, "unknown"]
        assert sum(
            reference.probability((*context, word)) for word in words
        ) == pytest.approx(1)


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark, tmp_path):
    model = KneserNeyModel.train(documents(spark, []), str(tmp_path / "model"))
    (row,) = model.score(documents(spark, [(1, "a b")])).collect()
    assert (row.n_tokens, row.n_known, row.score, row.perplexity) == (3, 0, 0, 1)


@pytest.mark.parametrize("size, stored_bits", [(1, 32), (50_000, 32), (50_000, 64)])
def test_memory_mapped_lookup_matches_only_stored_hashes(tmp_path, size, stored_bits):
    present, absent = np.random.default_rng(0).integers(0, 2**64, (2, size), np.uint64)
    present = np.sort(np.append(present, np.array([0, 2**64 - 1], np.uint64)))
    columns = [present % 7, present >> 20]
    with pa.OSFile(path := str(tmp_path / "shard"), "w") as output:
        write_shard(output, present, columns, stored_bits)
    mmap_table = MemoryMappedTable([path], 2)
    assert (mmap_table.look_up(present[::-1]) == np.array(columns)[:, ::-1]).all()
    assert not mmap_table.look_up(absent).any()


def test_skewed_context_is_sharded_evenly_and_aggregated_exactly(monkeypatch):
    monkeypatch.setattr(ngram_counts, "_UNSUMMED_NGRAMS", 1_000)
    ids = [np.full(16_000, 5, np.uint8), np.arange(16_000, dtype=np.uint64) << 30]
    payloads = (
        NgramCounts(ids, [np.full(16_000, 200, np.uint8)])
        .parcels(8)["parcel"]
        .to_pylist()
    )
    shards = [NgramCounts.received([payload] * 3) for payload in payloads]
    assert len(shards) == 8 and all(1_800 < len(shard) < 2_200 for shard in shards)
    merged = NgramCounts.joined(shards)
    assert sorted(merged.ids[1]) == ids[1].tolist() and set(merged.counts[0]) == {600}
