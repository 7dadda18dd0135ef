"""Test operators against brute-force results, using the query plans chosen for large data."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.rows import make_df, values
from tests.settings import settings
from tillhouse.operators.as_of import DimensionVersions
from tillhouse.operators.best import greatest_per_key
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.constraints import ConstraintViolation, require_key
from tillhouse.operators.cooccurrence import count_frequent_pairs
from tillhouse.operators.hierarchy import build_ancestor_chains
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import (
    RunningAggregate,
    count_smaller,
    number_rows,
    previous_row,
    count_preceding_rows,
    with_running,
)
from tillhouse.operators.placement import repartition_for_write
from tillhouse.operators.skew import HOT_KEY_SETTING, detect_hot_keys

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_detects_hot_keys_by_sampling(spark):
    id_col = F.col("id")
    key = (
        F.when(id_col % 3 == 0, None)
        .when(id_col % 10 == 1, -1)
        .otherwise(id_col % 1000)
    )
    df = spark.range(100_000).withColumn("key", key)
    with settings(spark, {HOT_KEY_SETTING: "2000"}):
        is_hot_key, is_hot_id = detect_hot_keys(df, [["key"], ["id"]], most=10)
        (is_hottest_key,) = detect_hot_keys(df, [["key"]], most=1)
    assert is_hot_id is None
    assert values(df.where(is_hot_key).select("key").distinct()) == [-1, None]
    assert values(df.where(is_hottest_key).select("key").distinct()) == [None]


def test_repartitions_for_write_only_when_unclustered_or_underpartitioned(spark):
    df = spark.range(8_000)
    clustered_key = F.expr("id div 200")
    unclustered_key = F.expr("id % 40")
    assert repartition_for_write(df, clustered_key) is df
    assert (
        largest_task_share(repartition_for_write(df.coalesce(1), clustered_key)) < 0.5
    )
    files_df = (
        repartition_for_write(df, unclustered_key)
        .select(F.spark_partition_id(), unclustered_key)
        .distinct()
    )
    assert files_df.count() == 40


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(how):
    df = make_df("id int, key int", [(n, [7, None, n % 40][n % 3]) for n in range(600)])
    lookup_df = make_df(
        "key int, label string",
        [(7, "twice"), *((n, f"#{n}") for n in range(1, 30, 2))],
    )
    assert values(lookup(df, {"key": lookup_df}, ["id"], how)) == values(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_distributes_hot_key_across_partitions(spark, hot_key):
    key = F.when(F.col("id") < 8_000, hot_key).otherwise(F.col("id"))
    df = spark.range(10_000).withColumn("key", key)
    lookup_df = spark.range(10_000).toDF("key").groupBy("key").count()
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.8
    assert largest_task_share(lookup(df, {"key": lookup_df}, ["id"])) < 0.3


def test_greatest_per_key_applies_partial_limit_before_shuffle():
    df = make_df("key int, at int", [(1, None), (1, 5), (1, 3), (2, None)]).repartition(
        2
    )
    result_df = greatest_per_key(df, ["key"], ["at"])
    assert values(result_df) == [(1, 5), (2, None)]
    assert (
        "row_number(), 1, Partial"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("count", [0, 1, 500])
def test_row_numbers_follow_code_point_order_without_gaps(count):
    ids = [f"{'aZé😀Ａ'[n % 5]}{n}" for n in range(count)]
    df = make_df("id string", [(row_id,) for row_id in ids]).repartition(3)
    numbered_df = number_rows(df, ["id"], "number", after=2**32)
    assert values(numbered_df) == [
        (row_id, 2**32 + n) for n, row_id in enumerate(sorted(ids), 1)
    ]


def test_running_aggregates_span_range_partition_boundaries():
    rng = Random(3)
    amounts = [None, *range(9)]
    rows = [(rng.choice([5, 5, n % 11]), n, rng.choice(amounts)) for n in range(400)]
    result_df = with_running(
        make_df("key int, at int, amount int", rows),
        ["key"],
        ["at"],
        earlier=count_preceding_rows(),
        before=previous_row(["at"], "amount"),
        total=RunningAggregate(F.sum, F.col("amount")),
        next_at=RunningAggregate(F.min, F.col("at"), successors=True),
    )
    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        _, times, amounts = zip(*group)
        for index, at in enumerate(times):
            non_null = [amount for amount in amounts[:index] if amount is not None]
            prev_amount = (None, *amounts)[index]
            next_at = (*times, None)[index + 1]
            expected.append(
                (
                    at,
                    index or None,
                    prev_amount,
                    sum(non_null) if non_null else None,
                    next_at,
                )
            )
    actual_df = result_df.select("at", "earlier", "before.amount", "total", "next_at")
    assert_same_rows(actual_df.collect(), expected)


def test_running_aggregates_distribute_hot_key_across_partitions(spark):
    df = spark.range(5_000).withColumn("key", F.lit("hot"))
    assert (
        largest_task_share(
            with_running(df, ["key"], ["id"], earlier=count_preceding_rows())
        )
        < 0.3
    )


def test_count_smaller_includes_duplicates():
    numbers = [Random(n).randrange(60) for n in range(300)]
    counts_df = count_smaller(make_df("value int", [(n,) for n in numbers]), "value")
    expected = [
        (n, numbers.count(n), sum(m < n for m in numbers)) for n in sorted(set(numbers))
    ]
    assert values(counts_df) == expected


@pytest.mark.parametrize("short_history", [0, 64])
def test_as_of_join_handles_boundaries_gaps_and_nested_versions(short_history):
    validity_ranges = {
        1: (2, 2),
        2: (3, 9),
        3: (5, 7),
        4: (5, 6),
        5: (10, 12),
        6: (11, 0),
    }
    versions_df = make_df(
        "member string, version_key int, effective_date date, expiry_date date",
        [
            ("A", key, day(start), day(end))
            for key, (start, end) in validity_ranges.items()
        ],
    )
    fact_rows = [
        *((n, "A", day(n)) for n in range(13)),
        (13, None, day(5)),
        (14, "B", day(5)),
    ]
    facts_df = make_df("id int, member string, day date", fact_rows)
    dimension = DimensionVersions(versions_df, "member", "version_key", short_history)
    joined_df = dimension.join_as_of(facts_df, "day", ["id"])
    _, keys, match_types = zip(*values(joined_df, "id", "version_key", "match_type"))
    assert keys == (1, 1, None, 2, 2, 4, 3, 2, 2, None, 5, 5, None, None, None)
    assert match_types[:4] == ("earliest", "earliest", None, "valid")


def test_as_of_join_matches_brute_force_with_mixed_history_lengths():
    rng = Random(11)
    members = [*"A" * 40, *"BB", *"CCC", *"D" * 9]
    versions = [
        (member, key, day(rng.randrange(3, 20)), day(rng.randrange(25)))
        for key, member in enumerate(members)
    ]
    fact_rows = [(member, day(offset)) for member in "ABCDE" for offset in range(26)]

    def get_expected_key(member, as_of_date):
        history = sorted(
            (start, key, end) for name, key, start, end in versions if name == member
        )
        valid_keys = [key for start, key, end in history if start <= as_of_date < end]
        return (
            history[0][1]
            if history and as_of_date < history[0][0]
            else (None, *valid_keys)[-1]
        )

    schema = "member string, key int, effective_date date, expiry_date date"
    dimension = DimensionVersions(
        make_df(schema, versions), "member", "key", short_history=3
    )
    joined_df = dimension.join_as_of(
        make_df("member string, day date", fact_rows), "day", ["day"]
    )
    assert values(joined_df, "member", "day", "key") == [
        (*row, get_expected_key(*row)) for row in fact_rows
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_ancestor_chains_handle_deep_hierarchies_cycles_and_orphans(
    spark, broadcast_limit
):
    parents = {0: None, **{n: n - 1 for n in range(1, 140)}}
    parents |= {200: 201, 201: 202, 202: 200, 203: 200, 204: 204, 205: 999}
    parents |= {300 + n: 300 + (n + 1) % 64 for n in range(64)}
    expected = []
    for node in parents:
        chain = [node]
        while (parent := parents[chain[-1]]) in parents and parent not in chain:
            chain.append(parent)
        expected.append((node, [(ancestor, parents[ancestor]) for ancestor in chain]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual_df = build_ancestor_chains(
            make_df("node int, parent int", parents.items()), "node", "parent"
        )
    assert values(actual_df) == expected


def test_connected_components_handle_long_chains_and_hubs():
    members = Random(5).sample(range(1000), 400)
    chain = members[:100]
    hub = members[100:390]
    isolated = members[390:]
    edges = [
        (member, f"step{n + offset}")
        for n, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(member, "hub") for member in hub * 2]
    edges += [(member, f"own{member}") for member in isolated]
    components_df = find_connected_components(
        make_df("member int, link string", edges), "member", "link"
    )
    expected = [
        (m, min(component))
        for component in (chain, hub)
        for m in component
        if m != min(component)
    ]
    assert values(components_df) == sorted(expected)


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_frequent_pair_counts_are_exact_for_any_block_size(block_size):
    rng = Random(7)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 3, 6, 20])) for _ in range(25)
    ]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    expected_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    pairs_df, basket_count = count_frequent_pairs(
        make_df("basket int, item int", basket_items), block_size
    )
    assert basket_count == len(baskets)
    assert values(pairs_df) == sorted(
        (*pair, count) for pair, count in expected_counts.items() if count > 1
    )


def test_large_basket_is_not_exploded_into_pairs(spark):
    large_basket_df = spark.range(300_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("item")
    )
    basket_items_df = large_basket_df.union(
        make_df("basket int, item bigint", [(1, 5), (1, 6), (2, 6), (2, -1)])
    )
    assert values(count_frequent_pairs(basket_items_df)[0]) == [(5, 6, 2)]


def test_require_key_reports_nulls_and_duplicates():
    df = make_df("key int, name string", [(1, "a"), (1, None), (None, "c")])
    with pytest.raises(ConstraintViolation, match="null key.*null name.*repeated key"):
        require_key(df, "key", "things", ["name"])
    require_key(df.dropna(), "key", "things", ["name"])
