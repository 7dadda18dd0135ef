"""Compare approximate aggregations with exact results, using enough rows to exceed sketch capacity."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import source, values
from tillhouse.functions.money import net
from tillhouse.reports import estimates
from tillhouse.sources.extracts import extract


@pytest.fixture(scope="module", params=["sample", "wide"])
def orders(request, spark, extracts_at):
    if request.param == "sample":
        return extract(spark, extracts_at(0.01), "order_history")

    def hash_bucket(salt, num_buckets):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(num_buckets))

    # Product n gets (2n + 1) / 10,000 of the orders up to n = 39; the rest form a long tail.
    skewed_id = F.floor(F.sqrt(hash_bucket(1, 10_000)))
    product_id = F.when(skewed_id < 40, skewed_id).otherwise(-F.col("id") - 1)
    return spark.range(300_000, numPartitions=6).select(
        F.col("id").cast("string").alias("order_id"),
        hash_bucket(2, 200_000).cast("string").alias("customer_id"),
        product_id.cast("string").alias("product_id"),
        hash_bucket(3, 3).alias("customer_key"),
        F.date_add(F.lit(date(2022, 12, 1)), hash_bucket(4, 70).cast("int")).alias(
            "order_date"
        ),
        F.lit(1).alias("quantity"),
        F.exp(hash_bucket(5, 1000) / 100).cast("decimal(10,2)").alias("unit_price"),
        F.lit(None).cast("decimal(5,4)").alias("discount_pct"),
    )


def test_distinct_buyer_estimates_are_within_tolerance(orders):
    actual = estimates.buyers_by_period(
        estimates.daily_buyer_sketches(orders)
    ).collect()
    expected = {
        (period, start): (count, buyers)
        for period in ("day", "month", "year")
        for start, count, buyers in orders.groupBy(
            F.date_trunc(period, "order_date").cast("date")
        )
        .agg(F.count("*"), F.count_distinct("customer_id"))
        .collect()
    }
    assert len(actual) == len(expected)
    for period, start, count, estimate in actual:
        assert (count, pytest.approx(estimate, rel=0.04, abs=1)) == expected[
            period, start
        ]


@pytest.mark.usefixtures("spark")
def test_buyer_count_excludes_null_ids_and_includes_empty_ids():
    guest_order = {"customer_id": None, "order_date": datetime(2023, 1, 1)}
    orders = source("order_history", guest_order, {"customer_id": ""})
    sketches = estimates.daily_buyer_sketches(orders)
    assert values(
        estimates.buyers_by_period(sketches), "period", "buyers_estimate"
    ) == [
        ("day", 0),
        ("day", 1),
        ("month", 1),
        ("year", 1),
    ]


def test_percentile_rank_error_is_within_tolerance(orders):
    actual = estimates.order_value_percentiles(
        orders, source("prior_dim_customer", {})
    ).collect()
    segment = (
        F.when(F.col("customer_key") == 1, "Gold").otherwise("Unknown").alias("segment")
    )
    net_pdf = orders.select(
        F.year("order_date").alias("year"), segment, net().alias("net")
    ).toPandas()
    groups = net_pdf.groupby(["year", "segment"])["net"]
    assert len(actual) == groups.ngroups
    for row in actual:
        group = groups.get_group((row.order_year, row.segment))
        assert row.order_count == len(group)
        for name, quantile in estimates.PERCENTILES.items():
            assert (group < row[name]).sum() <= (quantile + 0.001) * len(group) + 1
            assert (group <= row[name]).sum() >= (quantile - 0.001) * len(group) - 1


@pytest.mark.usefixtures("spark")
def test_percentiles_of_single_large_order_equal_its_amount():
    order = {"quantity": 2**31 - 1, "unit_price": Decimal("99999999.99")}
    actual = estimates.order_value_percentiles(
        source("order_history", order), source("prior_dim_customer")
    )
    (percentiles,) = values(actual, *estimates.PERCENTILES)
    assert set(percentiles) == {order["quantity"] * order["unit_price"]}


def test_best_sellers_include_all_frequent_products_with_bounded_count_error(orders):
    rows = estimates.best_sellers(orders).collect()
    actual = {(year, product): counts for year, product, *counts in rows}
    year = F.year("order_date")
    totals_by_year = dict(orders.groupBy(year).count().collect())
    assert actual
    for order_year, product, count in (
        orders.groupBy(year, "product_id").count().collect()
    ):
        total = totals_by_year[order_year]
        if (order_year, product) in actual:
            assert count >= 0.004 * total
            assert actual[order_year, product] == [
                pytest.approx(count, abs=0.0005 * total),
                total,
            ]
        else:
            assert count < 0.005 * total
