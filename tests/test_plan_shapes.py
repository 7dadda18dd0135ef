"""Test physical plan properties that only affect performance at scale."""

import re
from contextlib import redirect_stdout
from datetime import date
from io import StringIO

import pytest

from tillhouse.bronze.orders import filter_by_delivery_date
from tillhouse.gold.keys import with_key_checks
from tillhouse.reports import queries as reports
from tillhouse.reports.sales import build_sales_cube
from tillhouse.silver.customers import customers_from_crm
from tillhouse.silver.orders import orders_from_feed
from tillhouse.sources.extracts import extract, extracts

STAR_SCHEMA_TABLES = ("order_history", "prior_dim_customer", "prior_dim_product")


@pytest.fixture
def sample(extracts_at):
    return extracts_at(0.01)


def plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", plan(df), re.MULTILINE))


def test_delivery_date_filter_is_pushed_down(spark, sample):
    filtered_df = filter_by_delivery_date(
        extract(spark, sample, "order_feed"), date(2024, 3, 13)
    )
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(delivered_at", plan(filtered_df)
    )


def test_report_prunes_unused_columns(spark, sample):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan(reports.daily_sales(spark, sample))
    )
    expected_columns = ["order_date", "quantity", "unit_price", "discount_pct"]
    assert re.findall(r"(\w+):", read_schema) == expected_columns


def test_cleaning_uses_single_shuffle(spark, sample):
    assert count_shuffles(orders_from_feed(extract(spark, sample, "order_feed"))) == 1
    assert (
        count_shuffles(customers_from_crm(extract(spark, sample, "crm_customers"))) == 1
    )


def test_foreign_key_checks_against_large_dimensions_do_not_shuffle_facts(
    spark, sample
):
    facts_df = extract(spark, sample, "order_history")
    dimensions = (
        spark.range(2_000_000).toDF(key) for key in ("customer_key", "product_key")
    )
    assert count_shuffles(with_key_checks(facts_df, *dimensions)) == 0


def test_cube_does_not_shuffle_customers_per_grouping_set(spark, sample):
    plan_text = plan(build_sales_cube(*extracts(spark, sample, *STAR_SCHEMA_TABLES)))
    shuffle_keys = re.findall(r"hashpartitioning\((.*)\)", plan_text)
    assert shuffle_keys and not any(
        "grouping_level" in key and "customer_id" in key for key in shuffle_keys
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "report",
    [
        reports.daily_sales,
        reports.monthly_revenue,
        reports.product_performance,
        reports.rolling_active_customers,
        reports.sales_by_address_at_order,
        reports.month_end_customer_base,
    ],
)
def test_rank_and_range_queries_avoid_single_partition_and_cross_join(
    spark, sample, report
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", plan(report(spark, sample))
    )


@pytest.mark.parametrize(
    "estimate", [reports.approx_best_sellers, reports.approx_order_value_percentiles]
)
def test_sketches_use_full_parallelism_and_two_level_merge(spark, sample, estimate):
    df = estimate(spark, sample)
    assert "Coalesce" not in plan(df) and count_shuffles(df) == 2
