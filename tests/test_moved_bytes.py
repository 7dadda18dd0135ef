"""Test shuffle volume and storage size when tables exceed the broadcast threshold.

All orders, customers and addresses are synthetic.
"""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.rows import source, values
from tests.settings import settings
from tests.shuffled import measure_shuffle_bytes
from tillhouse.batch import Batch
from tillhouse.bronze.customers import load_customers
from tillhouse.bronze.orders import valid_orders
from tillhouse.gold.dim_customer import update_dim_customer
from tillhouse.gold.fact_sales import catch_up_fact_sales, import_history
from tillhouse.operators.in_place import filter_in_place
from tillhouse.operators.upsert import delete_and_insert
from tillhouse.silver.customers import (
    build_silver_customers_job,
    customers_from_crm,
    get_latest_customers,
)
from tillhouse.silver.orders import COLUMNS, get_latest_orders, build_silver_orders_job

ROW_COUNT = 20_000


@pytest.fixture(autouse=True)
def low_broadcast_limit(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        yield


def ingest_orders(lake, day, first=0):
    """Append one day of orders to Bronze. Every 50th arrives late; every 100th has a second version."""
    order_number = F.col("id") - (F.col("id") % 100 == 1).cast("int")
    late_order_date = F.when(F.col("id") % 50 == 0, "2024-01-15 10:00:00")
    overrides = {
        "order_id": F.concat(F.lit(" O"), order_number),
        "order_date": late_order_date.otherwise(f"2024-03-{day - 1} 10:00:00"),
        "shipping_address": F.sha2(F.col("id").cast("string"), 512),
        "delivered_at": F.lit(date(2024, 3, day)).cast("timestamp"),
    }
    records = lake.spark.range(first, first + ROW_COUNT).crossJoin(
        source("order_feed", {})
    )
    lake.bronze_orders.append(valid_orders(records.withColumns(overrides)))


def assert_silver_is_current(lake):
    expected = values(get_latest_orders(lake.bronze_orders.read()))
    assert values(lake.silver_orders.read(), *COLUMNS) == expected


def hashes(spark):
    return spark.range(ROW_COUNT).selectExpr(
        "id", "int(id % 2) AS day", "sha2(string(id), 256) AS hash"
    )


@pytest.mark.parametrize("limit", ["1m", "-1"])
def test_filter_in_place_selects_rows_across_file_and_bitmap_boundaries(
    spark, lake, limit
):
    table = lake.table("test/numbers")
    table.replace(spark.range(0, 300_000, numPartitions=3))
    expected_ids = [0, 7, 8, 32_767, 65_536, 99_999, 200_000, 232_768]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        filtered_df = filter_in_place(
            table.read(), lambda df: df.where(F.col("id").isin(expected_ids))
        )
        assert values(filtered_df) == expected_ids


def test_on_time_orders_load_into_silver_and_fact_without_full_shuffle(spark, lake):
    ingest_orders(lake, 12)
    ingest_orders(lake, 13, first=ROW_COUNT - 100)
    assert (
        measure_shuffle_bytes(spark, lambda: build_silver_orders_job(lake).rebuild("b"))
        < 2 * ROW_COUNT * 100
    )
    assert_silver_is_current(lake)

    lake.dim_customer.replace(source("prior_dim_customer", {}))
    lake.dim_product.replace(source("prior_dim_product", {}))
    import_history(
        lake, source("order_history", {"order_id": "O7"}, {"order_id": "H1"})
    )
    assert (
        measure_shuffle_bytes(spark, lambda: catch_up_fact_sales(lake, "b")) < ROW_COUNT
    )
    silver_rows = values(lake.silver_orders.read(), "order_id", "order_date_key")
    assert values(lake.fact_sales.read(), "order_id", "date_key") == [
        ("H1", 20230115),
        *silver_rows,
    ]


def test_hashes_are_compressed_on_disk(spark, lake):
    table = lake.table("test/hashes")
    table.replace(hashes(spark).select("hash"))
    assert (
        sum(file.stat().st_size for file in Path(table.path).rglob("*.parquet"))
        < ROW_COUNT * 45
    )


def test_large_delete_does_not_shuffle_retained_rows(spark, lake):
    table = lake.table("test/hashes", ["day"])
    table.replace(hashes(spark))
    delete_keys = spark.range(0, ROW_COUNT, 3)
    inserts = hashes(spark).where("id = 3")
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: delete_and_insert(
            table.snapshot(), {("0",), ("1",)}, delete_keys, inserts
        ),
    )
    assert shuffle_bytes < ROW_COUNT * 45
    assert values(table.read()) == values(hashes(spark).where("id % 3 > 0 OR id = 3"))


def test_customer_deduplication_does_not_shuffle_hashes(spark, lake):
    overrides = {name: F.col("id").cast("string") for name in ("customer_id", "email")}
    records = (
        spark.range(ROW_COUNT)
        .crossJoin(source("crm_customers", {}))
        .withColumns(overrides)
    )
    load_customers(lake, records.drop("id"), Batch.nightly(date(2024, 3, 1)))
    assert (
        measure_shuffle_bytes(
            spark, lambda: build_silver_customers_job(lake).rebuild("b")
        )
        < ROW_COUNT * 55
    )
    expected_df = get_latest_customers(lake.bronze_customers.read())
    assert values(lake.silver_customers.read(), *expected_df.columns) == values(
        expected_df
    )


def test_incremental_silver_orders_load_shuffles_only_ranking_columns(spark, lake):
    for day, first in ((12, 0), (13, ROW_COUNT - 20)):
        ingest_orders(lake, day, first)
        max_shuffle_bytes = ROW_COUNT * (330 if first else 100)
        assert (
            measure_shuffle_bytes(
                spark, lambda: build_silver_orders_job(lake).catch_up("b")
            )
            < max_shuffle_bytes
        )
    assert_silver_is_current(lake)
    counts_by_run = lake.silver_orders.read().groupBy("first_run", "last_run").count()
    assert values(counts_by_run) == [(1, 1, 19_780), (1, 2, 20), (2, 2, 19_780)]


def test_repeated_merge_rewrites_dimension_only_on_changes(lake):
    def merge_customers(*records):
        customers = customers_from_crm(source("crm_customers", *records))
        return update_dim_customer(lake, customers, date(2024, 3, 1))

    lake.dim_customer.replace(source("prior_dim_customer", {}))
    first_metrics = merge_customers({"city": "Newtown"})
    assert merge_customers({"city": "Newtown"}) == {
        **first_metrics,
        "changed": 0,
        "unchanged": 1,
    }
    assert lake.dim_customer.snapshot().version == 2
    assert (
        merge_customers({"city": "Newtown"}, {"customer_id": "C2"})["total_rows"] == 3
    )
