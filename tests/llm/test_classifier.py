import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.classifier import co_train
from tillhouse.llm.queries import quality_classifier
from tillhouse.llm.tables import read_corpus_table


def poor():
    return {"poor": F.col("quality") == 0}


def test_predicts_held_out_labels_with_calibrated_scores(spark, extracts_at):
    docs, labels = (
        read_corpus_table(spark, extracts_at(0.1), name)
        for name in ("documents", "labels")
    )
    held_out = F.col("doc_id") % 3 == 0
    classifier = quality_classifier(docs, labels.where(~held_out))
    assert len(classifier.exchanged) == 3 and min(classifier.exchanged) > 100

    scored = classifier.score(docs.join(labels.where(held_out), "doc_id")).toPandas()
    is_clean = (scored.quality == 1) & (scored.toxic == 0)
    assert scored.kept[is_clean].mean() > 0.98 and scored.kept[~is_clean].mean() < 0.1
    assert ((scored.p_low_quality - (1 - scored.quality)) ** 2).mean() < 0.02
    assert abs(scored.p_toxic.mean() - scored.toxic.mean()) < 0.02


def test_co_training_learns_features_absent_from_labelled_data(spark):
    # Synthetic spam. Labelled spam contains "jackpot"; unlabelled spam from that source has "lottery".
    def make_row(i):
        keyword = "jackpot" if i < 600 else "lottery"
        return (
            (i, f"{prose(i, 60)} {keyword}", "spam")
            if i % 2
            else (i, prose(i, 61), "news")
        )

    docs = documents(spark, map(make_row, range(1_400)))
    labels = table(spark, "labels", [(i, 1 - i % 2, 0) for i in range(600)])
    posts = [(i, f"{prose(i, 60)} lottery", "blog") for i in range(5_000, 5_020)]
    unseen_source_docs = documents(spark, posts)

    def compute_mean_spam_score(rounds):
        classifier = co_train(docs, labels, poor(), rounds=rounds, confidence=0.95)
        return classifier.score(unseen_source_docs).agg(F.avg("p_poor")).first()[0]

    assert (
        compute_mean_spam_score(rounds=0) < 0.2
        and compute_mean_spam_score(rounds=2) > 0.6
    )


def test_scores_edge_case_rows_with_noisy_labels_and_preserves_columns(
    spark, as_on_a_cluster
):
    spam = [(i, "$$$ BUY!! " * (20 + i) + prose(i, 3)) for i in range(30)]
    clean = [(i, prose(i)) for i in range(30, 120)]
    edge_cases = [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (200, prose(0, 80_000)),
        clean[0],
        clean[0],
    ]
    docs = with_conflicting_columns(
        documents(spark, spam + clean + edge_cases), "kept", "p_poor"
    )
    label_rows = [(i, int(i >= 30), None) for i in range(0, 120, 2)]
    label_rows += [(None, 0, 0), (31, None, 0), (33, 0, 0), (33, 1, 0), (999, 0, 0)]
    classifier = co_train(docs, table(spark, "labels", label_rows), poor(), rounds=1)

    scores = [row.p_poor for row in classifier.score(docs).collect()]
    assert len(scores) == docs.count() and np.isfinite(scores).all()
    filtered_docs = classifier.keep(docs)
    assert filtered_docs.dtypes == docs.dtypes
    assert_columns_preserved(rows := filtered_docs.collect())
    assert sorted(
        (r.doc_id, r.text) for r in rows if r.doc_id not in (None, 200)
    ) == sorted([*clean, clean[0], clean[0]])


def test_keeps_all_documents_when_labels_are_empty_or_all_clean(spark):
    docs = documents(spark, enumerate([*EDGE_CASE_TEXTS, *map(prose, range(20))]))
    for label_rows in ([], [(12, 1, 0)], [(i, 1, None) for i in range(10, 25)]):
        defects = {**poor(), "toxic": F.col("toxic") == 1}
        classifier = co_train(
            docs, table(spark, "labels", label_rows), defects, rounds=1
        )
        assert classifier.keep(docs).count() == docs.count()
