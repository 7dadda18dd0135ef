from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparison import assert_matches_specification
from tests.hostile_shop import EdgeCaseDataGenerator, write_extracts
from tests.rows import source, values
from tillhouse.bronze.orders import load_orders
from tillhouse.plans.nightly import import_dimensions
from tillhouse.plans.verification import make_failure_listener
from tillhouse.session import run_concurrently
from tillhouse.silver.orders import COLUMNS
from tillhouse.sources.extracts import extract, extracts
from tillhouse.storage.lake import ORDER_MONTH_PARTITION_COLUMNS, Lake
from tillhouse.streaming.feeds import CUSTOMERS_FEED, EVENTS_FEED, ORDERS_FEED
from tillhouse.streaming.ingest import (
    await_termination,
    get_landing_folder,
    start_stream,
)
from tillhouse.streaming.live_customers import (
    read_customer_history,
    compact_customer_history,
    update_customer_history,
)
from tillhouse.streaming.live_orders import DOWNSTREAM_TASKS, VERSION_COLUMNS
from tillhouse.streaming.live_site import publish_site_activity


@pytest.fixture
def shop(lake):
    import_dimensions(
        lake, source("prior_dim_customer", {}), source("prior_dim_product", {})
    )
    return lake


def land(lake, feed, *records):
    single_partition_df = source(feed.layout, *records).coalesce(1)
    single_partition_df.write.mode("append").parquet(get_landing_folder(lake, feed))


def stream(lake, feed, downstream_tasks, *records):
    land(lake, feed, *records)
    start_stream(lake, feed, downstream_tasks).awaitTermination()


def live_sales(lake):
    return values(
        lake.live_sales.read(), "date_key", "status", "order_count", "net_amount"
    )


def test_correction_replaces_order_but_stale_delivery_does_not(shop):
    stream(shop, ORDERS_FEED, DOWNSTREAM_TASKS, {"status": None})
    assert live_sales(shop) == [(20240115, "unknown", 1, Decimal(10))]

    correction = {
        "order_date": "2024-02-01 10:00:00",
        "delivered_at": datetime(2024, 3, 9),
    }
    stream(shop, ORDERS_FEED, DOWNSTREAM_TASKS, correction)
    stream(
        shop,
        ORDERS_FEED,
        DOWNSTREAM_TASKS,
        {"status": None, "delivered_at": datetime(2024, 3, 5)},
    )
    assert live_sales(shop) == [(20240201, "completed", 1, Decimal(10))]
    assert values(
        shop.order_versions.read(), "date_key", "customer_key", "segment"
    ) == [
        (20240115, 1, "Gold"),
        (20240201, 1, "Gold"),
    ]


def test_batch_is_processed_exactly_once_after_failure_at_any_table(spark, shop):
    land(shop, ORDERS_FEED, {}, {}, {"quantity": "0"})
    for failure_point in [
        ("bronze/orders_rejected", "written"),
        ("silver/orders", "published"),
        ("gold/live_sales", "written"),
        ("gold/order_versions", "published"),
    ]:
        failing_lake = Lake(spark, shop.root, make_failure_listener(*failure_point))
        with pytest.raises(StreamingQueryException, match="RunStopped"):
            start_stream(failing_lake, ORDERS_FEED, DOWNSTREAM_TASKS).awaitTermination()
    start_stream(shop, ORDERS_FEED, DOWNSTREAM_TASKS).awaitTermination()
    tables = (
        shop.bronze_orders,
        shop.rejected_orders,
        shop.silver_orders,
        shop.order_versions,
    )
    assert [table.read().count() for table in tables] == [2, 1, 1, 1]
    assert live_sales(shop) == [(20240115, "completed", 1, Decimal(10))]


def test_delivery_can_span_micro_batches_of_running_stream(lake):
    land(lake, ORDERS_FEED, {})
    query = start_stream(
        lake, ORDERS_FEED, interval="100 milliseconds", files_per_batch=1
    )
    try:
        land(lake, ORDERS_FEED, {})
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        lake.bronze_orders.read().count() == lake.bronze_orders.snapshot().version == 2
    )


def test_new_checkpoint_does_not_lose_or_duplicate_rows(lake, tmp_path):
    stream(lake, ORDERS_FEED, (), {}, {}, {"quantity": "0"})
    stream(lake, ORDERS_FEED, (), {"order_id": "O2"})
    stream(
        lake,
        EVENTS_FEED,
        (),
        {"event_id": 1, "ts": datetime(2020, 1, 1)},
        {"event_id": 2},
    )
    land(lake, ORDERS_FEED, {"order_id": "O3"})
    for feed in (ORDERS_FEED, EVENTS_FEED):
        start_stream(
            lake, feed, checkpoint=str(tmp_path / feed.layout)
        ).awaitTermination()
    assert values(lake.bronze_orders.read(), "order_id") == ["O1", "O1", "O2", "O3"]
    tables = (lake.rejected_orders, lake.bronze_events, lake.rejected_events)
    assert [table.read().count() for table in tables] == [1, 1, 1]


def test_mixing_streaming_and_batch_ingestion_does_not_duplicate_rows(lake):
    load_orders(lake, source("order_feed", {}, {"quantity": "0"}))
    stream(lake, ORDERS_FEED, (), {}, {"quantity": "0"}, {"order_id": "O2"})
    load_orders(lake, source("order_feed", {}, {"order_id": "O2"}))
    assert values(lake.bronze_orders.read(), "order_id") == ["O1", "O2"]
    assert lake.rejected_orders.read().count() == 1


def test_backlog_is_processed_in_bounded_batches_with_pause_and_resume(lake):
    for i in range(3):
        land(lake, ORDERS_FEED, {"order_id": f"O{i}"})
    for pause_before, expected in [(1, 1), (None, 3)]:
        await_termination(
            start_stream(
                lake, ORDERS_FEED, files_per_batch=1, pause_before=pause_before
            )
        )
        assert (
            lake.bronze_orders.read().count()
            == lake.bronze_orders.snapshot().version
            == expected
        )


def test_late_edit_splits_version_and_restores_deduplicated_later_edit(lake):
    def edit(day, city, customer_id="C1"):
        return {
            "customer_id": customer_id,
            "last_updated": f"2024-01-0{day}T00:00:00",
            "city": city,
        }

    tasks = [update_customer_history]
    stream(
        lake,
        CUSTOMERS_FEED,
        tasks,
        edit(1, "A"),
        edit(5, "A"),
        edit(1, "Z", "C2"),
        edit("x", "B"),
    )
    assert values(read_customer_history(lake), "city") == ["A", "Z"]
    previous_snapshot = lake.customer_revisions.snapshot()
    stream(lake, CUSTOMERS_FEED, tasks, edit(3, "B"))
    new_revisions_df = (
        lake.customer_revisions.snapshot().without(previous_snapshot).read()
    )
    assert values(new_revisions_df, "customer_id") == ["C1"] * 3
    assert values(
        read_customer_history(lake), "customer_id", "version", "city", "valid_to"
    ) == [
        ("C1", 1, "A", datetime(2024, 1, 3)),
        ("C1", 2, "B", datetime(2024, 1, 5)),
        ("C1", 3, "A", None),
        ("C2", 1, "Z", None),
    ]
    assert values(lake.undated_customer_edits.read(), "last_updated") == [
        "2024-01-0xT00:00:00"
    ]

    history = values(read_customer_history(lake))
    assert (
        compact_customer_history(lake) == 4
        and values(read_customer_history(lake)) == history
    )


def test_late_duplicate_events_are_counted_once(lake):
    def make_event(event_id, hour, user_id):
        return {
            "event_id": event_id,
            "ts": datetime(2020, 1, 1, hour, 30),
            "user_id": user_id,
        }

    tasks = [publish_site_activity]
    stream(
        lake,
        EVENTS_FEED,
        tasks,
        make_event(1, 8, 7),
        make_event(2, 9, None),
        {"event_id": 3},
    )
    stream(lake, EVENTS_FEED, tasks, make_event(1, 8, 7), make_event(4, 8, 7))
    assert values(lake.site_activity.read()) == [
        (datetime(2020, 1, 1, 8), "unknown", 2, 1),
        (datetime(2020, 1, 1, 9), "unknown", 1, 0),
    ]
    assert (lake.bronze_events.read().count(), lake.rejected_events.read().count()) == (
        4,
        1,
    )


@pytest.mark.parametrize(("data", "waves"), [("sample", 2), ("hostile", 3)])
def test_results_are_independent_of_batching_restarts_and_arrival_order(
    request, lake, tmp_path, data, waves
):
    if data == "sample":
        data_dir = request.getfixturevalue("extracts_at")(0.001)
    else:
        request.getfixturevalue("as_on_a_cluster")
        data_dir = write_extracts(tmp_path, EdgeCaseDataGenerator(1).tables())
    spark = lake.spark
    import_dimensions(
        lake, *extracts(spark, data_dir, "prior_dim_customer", "prior_dim_product")
    )

    def ingest_in_batches(feed, split_column, *downstream_tasks):
        source_df = extract(spark, data_dir, feed.layout)
        for bucket in range(waves):
            batch_df = source_df.where(
                F.pmod(F.xxhash64(split_column), F.lit(waves)) == bucket
            )
            batch_df.write.mode("append").parquet(get_landing_folder(lake, feed))
            start_stream(lake, feed, downstream_tasks).awaitTermination()

    run_concurrently(
        spark,
        lambda: ingest_in_batches(ORDERS_FEED, "file_name", *DOWNSTREAM_TASKS),
        lambda: ingest_in_batches(
            CUSTOMERS_FEED, "fetched_at", update_customer_history
        ),
        lambda: ingest_in_batches(EVENTS_FEED, "event_id", publish_site_activity),
    )
    assert lake.bronze_orders.snapshot().version > 1
    results = {
        "stream_silver_orders": lake.silver_orders.read().select(*COLUMNS),
        "stream_daily_sales": lake.live_sales.read().drop(
            *ORDER_MONTH_PARTITION_COLUMNS
        ),
        "stream_order_enrichment": lake.order_versions.read().select(*VERSION_COLUMNS),
        "stream_customer_history": read_customer_history(lake),
        "stream_site_activity": lake.site_activity.read(),
    }
    for name, result_df in results.items():
        assert_matches_specification(result_df, name, data_dir)
