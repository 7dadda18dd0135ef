from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.rows import make_df, source, values
from tillhouse.bronze.customers import parsed_customers
from tillhouse.bronze.orders import load_orders, valid_orders
from tillhouse.silver.customers import build_silver_customers_job
from tillhouse.silver.legacy import backfill_orders
from tillhouse.silver.orders import (
    get_latest_orders,
    build_silver_orders_job,
    orders_from_feed,
    reprocess_day,
)
from tillhouse.storage.upkeep import compact

pytestmark = pytest.mark.usefixtures("spark")


def ingest_orders(lake, delivery_day, *records, waive=()):
    rows = (
        {**record, "delivered_at": datetime(2024, 3, delivery_day)}
        for record in records
    )
    load_orders(lake, source("order_feed", *rows), waive)


def test_casts_order_fields_and_derives_amounts_and_dates():
    record = {
        "order_id": " O1 ",
        "quantity": "3",
        "unit_price": "19.995",
        "discount_pct": "7.5%",
    }
    (order,) = orders_from_feed(source("order_feed", record, record)).collect()
    assert (order.order_id, order.order_date_key, order.order_day) == (
        "O1",
        20240115,
        15,
    )
    amounts = (order.gross_amount, order.discount_amount, order.net_amount)
    assert amounts == (Decimal(60), Decimal("4.5"), Decimal("55.5"))


def test_multi_line_orders_can_be_deduplicated_by_composite_key():
    bronze_df = valid_orders(source("order_feed", {}, {}, {"product_id": "P2"}))
    assert get_latest_orders(bronze_df).count() == 1
    assert values(
        get_latest_orders(bronze_df, ["order_id", "product_id"]), "product_id"
    ) == ["P1", "P2"]


def test_incremental_load_after_rebuild_rewrites_only_changed_partitions(lake):
    job = build_silver_orders_job(lake)
    ingest_orders(
        lake, 1, {}, {}, {"order_id": "O2", "order_date": "2023-12-01 10:00:00"}
    )
    assert job.rebuild("one") == {"rows_read": 3, "rows_written": 2, "rows_dropped": 1}
    december_folders = lake.silver_orders.snapshot().only({("2023", "12")}).folders

    ingest_orders(
        lake,
        2,
        {"order_date": "2024-02-01 10:00:00"},
        {"order_id": "O2", "quantity": "x"},
    )
    assert job.catch_up("two") == {"inserted": 0, "updated": 1}
    silver_snapshot = lake.silver_orders.snapshot()
    assert values(
        silver_snapshot.read(),
        "order_month",
        "first_run",
        "last_run",
        "_silver_batch_id",
    ) == [
        (2, 1, 2, "two"),
        (12, 1, 1, "one"),
    ]
    assert silver_snapshot.only({("2023", "12")}).folders == december_folders

    job.catch_up("two")
    job.catch_up("one", before=date(2024, 3, 2))
    assert lake.silver_orders.snapshot() == silver_snapshot


def test_incremental_load_skips_processed_bronze_partitions(lake, tmp_path):
    ingest_orders(lake, 1, {})
    build_silver_orders_job(lake).catch_up("one")
    for file in tmp_path.glob("lake/bronze/orders/data/*/*/*.parquet"):
        file.write_text("made unreadable for the test")
    ingest_orders(lake, 2, {"order_id": "O2"})
    assert build_silver_orders_job(lake).catch_up("two") == {
        "inserted": 1,
        "updated": 0,
    }
    assert values(reprocess_day(lake, date(2024, 3, 2), "two").read(), "order_id") == [
        "O2"
    ]


def test_bronze_compaction_leaves_bronze_and_silver_data_unchanged(lake):
    for file_name in ("a.csv", "b.csv", "c.csv"):
        ingest_orders(lake, 1, {"file_name": file_name, "status": file_name})
    ingest_orders(lake, 2, {"order_id": "O2"})
    build_silver_orders_job(lake).catch_up("one")
    rows_before = values(lake.bronze_orders.read())

    assert [compact(lake.bronze_orders, most_folders=2) for _ in range(2)] == [3, 0]
    assert len(lake.bronze_orders.snapshot().folders) == 2
    assert values(lake.bronze_orders.read()) == rows_before
    assert build_silver_orders_job(lake).catch_up("two") == {
        "inserted": 0,
        "updated": 0,
    }


def test_order_with_waived_date_validation_can_be_corrected(lake):
    ingest_orders(lake, 1, {"order_date": "soon"}, waive=["bad_order_date"])
    build_silver_orders_job(lake).catch_up("one")
    assert values(lake.silver_orders.read(), "order_month") == [None]
    ingest_orders(lake, 2, {})
    build_silver_orders_job(lake).catch_up("two")
    assert values(lake.silver_orders.read(), "order_month") == [1]


def test_reprocess_day_leaves_main_silver_table_unchanged(lake):
    ingest_orders(lake, 1, {"status": "pending"})
    ingest_orders(lake, 2, {"status": "shipped"})
    build_silver_orders_job(lake).rebuild("full")
    assert values(reprocess_day(lake, date(2024, 3, 1), "day").read(), "status") == [
        "pending"
    ]
    assert reprocess_day(lake, date(2024, 3, 9), "day").read().isEmpty()
    assert values(lake.silver_orders.read(), "status") == ["shipped"]


def test_stale_crm_record_does_not_overwrite_newer_record(lake):
    update_timestamps = [
        "2024-02-01T00:00:00",
        "2024-01-01T00:00:00",
        "unreadable",
        "2024-02-01T00:00:00",
    ]
    run_ranges = []
    for day, last_updated in enumerate(update_timestamps, 1):
        record = {"last_updated": last_updated, "fetched_at": datetime(2024, 3, day)}
        lake.bronze_customers.append(parsed_customers(source("crm_customers", record)))
        build_silver_customers_job(lake).catch_up(f"day {day}")
        run_ranges += values(lake.silver_customers.read(), "first_run", "last_run")
    assert run_ranges == [(1, 1), (1, 1), (1, 1), (1, 4)]


def test_backfill_maps_columns_and_preserves_existing_orders(lake):
    column_mapping = {
        "no": "order_id",
        "day": "order_date",
        "item": "product_id",
        "n": "quantity",
        "each": "unit_price",
        "sent": "delivered_at",
    }
    legacy_df = make_df(
        "no string, day string, item string, n string, each string, sent timestamp",
        [
            (order_id, "2021-05-01 10:00:00", "P9", quantity, "5", datetime(2021, 6, 1))
            for order_id, quantity in [
                ("O1", "9"),
                ("L1", "2"),
                (" L1", "2"),
                ("L2", "none"),
            ]
        ],
    )
    history_df = source("order_history", {})
    first_metrics, second_metrics = (
        backfill_orders(lake, history_df, legacy_df, column_mapping) for _ in range(2)
    )
    assert first_metrics == {"added": 1, "already_present": 1, "rejected": 1}
    assert second_metrics == {"added": 0, "already_present": 2, "rejected": 0}
    assert values(lake.all_orders.read(), "order_id", "quantity", "origin") == [
        ("L1", 2, "legacy"),
        ("O1", 1, "history"),
    ]
    assert values(lake.rejected_legacy_orders.read(), "_reject_reason") == [
        "bad_quantity"
    ]
