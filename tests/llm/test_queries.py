"""Test the corpus queries and pipeline on sample data, edge cases and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    split_words,
    run_specification,
    table,
)
from tillhouse.llm import queries
from tillhouse.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tillhouse.llm.tables import SCHEMAS, read_corpus_table, get_tokenizer_path
from tillhouse.storage.scratch import materialize


def write_corpus(spark, folder, **tables):
    for name in SCHEMAS:
        df = tables[name] if name in tables else table(spark, name, [])
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, spark, extracts_at, tmp_path_factory):
    if request.param == "sample":
        return extracts_at(0.001)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(0, 9_000),
        *map(prose, range(20)),
    ]
    rows = [
        (i % 30 or None, text, [None, "b", "a"][i % 3]) for i, text in enumerate(texts)
    ]
    # Synthetic conversation turns with nulls, ties and duplicates.
    roles = ["assistant", None, "user"]
    turns = [
        (i % 3 or None, i % 4 or None, roles[i % 5 % 3], text)
        for i, text in enumerate(texts)
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd"),
        documents=documents(spark, rows + rows[-3:]),
        conversations=table(spark, "conversations", turns + turns[:5]),
    )


@pytest.fixture(scope="module")
def library():
    ranks = ByteBpe.from_file(get_tokenizer_path(queries.BYTE_VOCABULARY)).ranks
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_chat_report_matches_specification(spark, folder):
    report = queries.build_chat_report(
        read_corpus_table(spark, folder, "conversations")
    )
    expected = run_specification("chat_digests", folder, "conversations")
    assert_same_rows(report.drop("formatted_chars").collect(), expected)


def test_rule_verdicts_match_specification(spark, folder):
    expected = run_specification("rule_verdicts", folder, "documents")
    assert_same_rows(queries.rule_verdicts(spark, folder).collect(), expected)


def test_unigram_baseline_matches_specification(spark, folder):
    scores = queries.language_model_scores(spark, folder).drop("score", "perplexity")
    assert_same_rows(
        scores.collect(), run_specification("unigram_scores", folder, "documents")
    )


def test_source_mix_reports_every_row_and_allocates_full_word_budget(spark, folder):
    rows = queries.source_mix(spark, folder).collect()
    docs = read_corpus_table(spark, folder, "documents").collect()
    sizes = [(doc.doc_id, len(split_words(doc.text))) for doc in docs]
    assert_same_rows([row[:2] for row in rows], sizes)
    assert all(row.taken in {row.size * copies for copies in range(4)} for row in rows)
    sources = {(row.source_size, row.target) for row in rows}
    assert all(target <= 3 * size for size, target in sources)
    assert sum(target for _, target in sources) == pytest.approx(
        sum(size for _, size in sizes)
    )


def test_bpe_digests_match_tiktoken(spark, folder, library):
    def compute_digests(doc):
        ids = library.encode_ordinary(text := doc.text or "")
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        return doc.doc_id, len(ids), *digests

    expected = map(
        compute_digests, read_corpus_table(spark, folder, "documents").collect()
    )
    assert_same_rows(queries.byte_bpe_round_trip(spark, folder).collect(), expected)


def test_empty_tables_give_empty_results(spark, tmp_path):
    empty_dir = write_corpus(spark, tmp_path)
    jobs = [
        corpus_pipeline.run,
        lambda *args: queries.build_chat_report(
            read_corpus_table(*args, "conversations")
        ),
        queries.byte_bpe_round_trip,
        queries.source_mix,
        queries.embedding_duplicates,
        queries.simhash_duplicates,
        queries.quality_scores,
        queries.token_file_round_trip,
        queries.language_model_scores,
        queries.rule_verdicts,
        queries.repeated_passages,
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert [*pool.map(lambda job: job(spark, empty_dir).collect(), jobs)] == [
            []
        ] * len(jobs)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, library):
    # Synthetic documents: clean text, spam, duplicates, a shared passage and edge cases.
    clean = {i: prose(i, 150) for i in range(100)}
    spam = {i: "$$$ BUY!! " * (i - 80) + prose(i, 3) for i in range(100, 130)}
    quoted = " ".join(split_words(clean[3])[40:100])
    duplicates = {
        200: clean[1],
        201: clean[2] + " ",
        202: f"{prose(202)} {quoted} {prose(203)}",
    }
    rows = [
        (i, text, "ab"[i % 5 == 0]) for i, text in (clean | spam | duplicates).items()
    ]
    rows += [rows[7], (None, prose(300), None), (301, None, None)]
    votes = [(i, int(i in clean), 0) for i in range(0, 130, 2)]
    corpus = write_corpus(
        spark,
        tmp_path,
        documents=documents(spark, rows),
        labels=table(spark, "labels", votes),
    )

    docs = input_df = read_corpus_table(spark, corpus, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs.withColumn("kept", F.lit("mine")), corpus))
        results.append([row for row in docs.collect() if row.doc_id not in (None, 301)])
    classified, doc_deduped, passage_deduped, mixed, encoded = results

    assert sorted(row.doc_id for row in classified) == sorted([*clean, 7, *duplicates])
    assert sorted(row.doc_id for row in doc_deduped) == [*clean, 202]
    texts = clean | {202: f"{prose(202)} {prose(203)}"}
    assert {row.doc_id: (row.text, row.n_chars) for row in passage_deduped} == {
        i: (text, len(text)) for i, text in texts.items()
    }
    assert (
        sum(row.source == "b" for row in mixed)
        == 60
        > sum(row.source == "a" for row in mixed)
    )
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == sorted(
        (row.doc_id, library.encode_ordinary(texts[row.doc_id])) for row in mixed
    )
