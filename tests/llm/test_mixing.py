from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tillhouse.llm import mixing

SOURCES_SCHEMA = "source string, source_size bigint, weight double"


def collect_targets(spark, sources, **options):
    rates = mixing.compute_mixing_rates(
        spark.createDataFrame(sources, SOURCES_SCHEMA), **options
    )
    return {row.source: row.target for row in rates.collect()}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Initially only a exceeds its cap. Redistributing the excess then puts b over its cap too.
    sources = [
        ("a", 10, 4.0),
        ("b", 100, 3.0),
        ("c", 390, 2.0),
        (None, 500, 1.0),
        ("e", 0, 5.0),
    ]
    assert collect_targets(spark, sources) == pytest.approx(
        {"a": 30, "b": 300, "c": 670 * 2 / 3, None: 670 / 3, "e": 0}
    )


def test_mix_is_smaller_when_all_weighted_sources_are_capped(spark):
    sources = [("a", 10, 1.0), ("b", 20, 1.0), ("c", 999, 0.0), ("d", 5, None)]
    assert collect_targets(spark, sources) == {"a": 30, "b": 60, "c": 0, "d": 0}


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["b", None, "a", "Z", "é", "😀", "Ａ"]
    sizes = mixing.compute_source_sizes(
        documents(spark, [(1, "x", name) for name in names]), F.lit(1)
    )
    weighted = mixing.with_cyclic_weights(sizes, (1, 2, 3))
    weights = {row.source: row.weight for row in weighted.collect()}
    assert weights == {"Z": 1, "a": 2, "b": 3, "é": 1, "Ａ": 2, "😀": 3, None: 1}


def test_copy_counts_are_floor_or_ceil_of_rate_and_deterministic(
    spark, as_on_a_cluster
):
    expected_rates = {"hot": 0.25, None: 1.5, "full": 3.0, "unlisted": 0.0}
    sources = [*expected_rates, "hot", "hot"]
    docs = documents(spark, [(i, "x", sources[i % 6]) for i in range(6_000)])
    docs = with_conflicting_columns(docs, "copy")
    rate_rows = [
        (source, 1, 1.0, rate) for source, rate in expected_rates.items() if rate
    ]
    rates = spark.createDataFrame(
        rate_rows, ["source", "source_size", "target", "rate"]
    )

    rows = mixing.mix_sources(docs, rates).collect()
    assert_columns_preserved(rows)
    copies = Counter(row.doc_id for row in rows)
    for source, rate in expected_rates.items():
        counts = [copies[i] for i in range(6_000) if sources[i % 6] == source]
        assert all(abs(count - rate) < 1 for count in counts)
        assert sum(counts) / len(counts) == pytest.approx(rate, abs=0.05)

    def collect_sample(df, seed):
        return sorted(
            mixing.mix_sources(df, rates, seed).select("doc_id", "copy").collect()
        )

    assert collect_sample(docs.repartition(7), 0) == sorted(
        (row.doc_id, row.copy) for row in rows
    )
    assert collect_sample(docs, 1) != collect_sample(docs, 0)


def test_best_seeds_reduce_sampling_error_for_small_skewed_sources(spark):
    docs = documents(
        spark, [(i, "x", str(i % 10) if i % 10 else None) for i in range(300)]
    )
    size = (F.col("doc_id") % 29 + 1) * (F.col("doc_id") % 7 + 1)
    sources = mixing.compute_source_sizes(docs, size).withColumn("weight", F.lit(1))
    rates = mixing.compute_mixing_rates(sources, share=0.5)

    def max_relative_error(rates_df):
        report = mixing.build_mix_report(
            docs.withColumn("size", size), "size", rates_df
        )
        ratios = report.groupBy("source_size").agg(F.sum("taken") / F.max("target"))
        return max(abs(ratio - 1) for _, ratio in ratios.collect())

    assert (
        max_relative_error(mixing.with_best_seeds(docs, size, rates))
        < 0.1
        < max_relative_error(rates)
    )
