"""Test rejected order replay, delivery rollback and inventory load retries."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.rows import source, values
from tillhouse.batch import Batch
from tillhouse.bronze.orders import load_orders
from tillhouse.gold.daily_summary import refresh_summary
from tillhouse.gold.fact_sales import catch_up_fact_sales, import_history
from tillhouse.plans.inventory import FIELDS, load_inventory
from tillhouse.plans.nightly import import_dimensions
from tillhouse.plans.replay import build_format_repairs, replay_rejected, still_rejected
from tillhouse.plans.rollback import roll_back_delivery
from tillhouse.plans.verification import RunStopped, make_failure_listener
from tillhouse.silver.orders import build_silver_orders_job
from tillhouse.storage.lake import Lake
from tillhouse.storage.upkeep import compact


def make_order_record(delivery_day, order_id, **overrides):
    return {
        "order_id": order_id,
        "delivered_at": datetime(2024, 3, delivery_day),
        **overrides,
    }


def test_replay_is_idempotent_and_preserves_corrections(lake):
    feed_df = source(
        "order_feed",
        *[make_order_record(1, "new ", unit_price="$1,50")] * 2,
        make_order_record(1, "corrected", order_date="2024/01/15T10:00:00"),
        make_order_record(2, "corrected", unit_price="7"),
        make_order_record(1, "outdated"),
        make_order_record(2, "outdated", unit_price="8,00"),
        make_order_record(1, "hopeless", unit_price="1,500"),
    )
    load_orders(lake, feed_df)
    replayed_df, metrics = replay_rejected(lake, build_format_repairs(), "b")
    assert values(
        replayed_df, "order_id", "recovered_rows", "outcome", "unit_price"
    ) == [
        ("corrected", 1, "kept", 7),
        ("new", 2, "inserted", Decimal("1.5")),
        ("outdated", 1, "replaced", 8),
    ]
    assert metrics == {"recovered": 4, "still_rejected": 1}

    load_orders(lake, feed_df)
    assert compact(lake.recovered_orders, most_folders=0) == 4
    replayed_df, metrics = replay_rejected(lake, build_format_repairs(), "c")
    assert replayed_df.isEmpty() and metrics == {"recovered": 0, "still_rejected": 1}
    assert values(still_rejected(lake), "order_id") == ["hopeless"]
    assert (lake.bronze_orders.read().count(), lake.rejected_orders.read().count()) == (
        6,
        5,
    )


def test_rollback_recovers_from_failures_and_prevents_reingestion(spark, lake):
    history_df = source(
        "order_history", {"order_id": "old"}, make_order_record(2, "imported")
    )
    bad_records = [
        make_order_record(2, order_id, quantity="9")
        for order_id in ("old", "earlier", "only", "later")
    ]
    feed_df = source(
        "order_feed",
        make_order_record(1, "earlier"),
        *bad_records,
        make_order_record(2, "rejected", unit_price="$1"),
        make_order_record(3, "later"),
    )

    def run_pipeline():
        load_orders(lake, feed_df)
        build_silver_orders_job(lake).rebuild("b")
        catch_up_fact_sales(lake, "b")
        refresh_summary(lake, history_df)

    import_dimensions(
        lake, source("prior_dim_customer", {}), source("prior_dim_product", {})
    )
    import_history(lake, history_df)
    run_pipeline()
    delivery_date = date(2024, 3, 2)
    for table in ("bronze/orders", "silver/orders", "gold/fact_sales"):
        with pytest.raises(RunStopped):
            roll_back_delivery(
                Lake(spark, lake.root, make_failure_listener(table, "written")),
                delivery_date,
                history_df,
            )
    changes_df, metrics = roll_back_delivery(lake, delivery_date, history_df)
    assert values(
        changes_df, "order_id", "outcome", "old_net_amount", "new_date_key"
    ) == [
        ("earlier", "restored", 90, 20240115),
        ("old", "restored", 90, 20230115),
        ("only", "removed", 90, None),
    ]
    assert metrics == {"restored": 2, "removed": 1}
    expected_totals = [(20230115, 2, 20), (20240115, 2, 20)]
    assert (
        values(lake.daily_sales.read(), "date_key", "order_count", "net_amount")
        == expected_totals
    )

    assert roll_back_delivery(lake, delivery_date, history_df)[1] == {
        "restored": 0,
        "removed": 0,
    }
    assert replay_rejected(lake, build_format_repairs(), "b")[1]["recovered"] == 0
    run_pipeline()
    assert values(lake.fact_sales.read(), "quantity") == [1] * 4
    assert (
        values(lake.daily_sales.read(), "date_key", "order_count", "net_amount")
        == expected_totals
    )
    assert lake.withdrawn_orders.read().count() == 4


def test_inventory_load_forward_fills_weeks_with_counts_and_is_idempotent(lake):
    def make_stock_counts(*rows):
        return source("stock_counts", *(dict(zip(FIELDS, row)) for row in rows))

    sunday = datetime(2024, 5, 12, 23)
    later_monday = datetime(2024, 5, 27)
    first_df = make_stock_counts(
        ("P1", "north", sunday, 5),
        ("P9", "north", later_monday, -1),
        ("P1", None, later_monday, 1),
    )
    second_df = make_stock_counts(
        (" P1", "north", sunday, 3), ("P1", "north", sunday, 4)
    )
    products_df = source("prior_dim_product", {"cost_price": Decimal("2.50")})
    for counts_df, day, expected_loaded in [
        (first_df, 1, 2),
        (first_df, 1, 0),
        (second_df, 2, 2),
    ]:
        metrics = load_inventory(
            lake, counts_df, products_df, Batch.nightly(date(2024, 6, day))
        )
        assert metrics["rows_loaded"] == expected_loaded
    assert values(lake.fact_inventory.read().drop("depot", "counted_at")) == [
        (date(2024, 5, 6), "P1", 1, 3, False, Decimal("7.5")),
        (date(2024, 5, 27), "P1", 1, 3, True, Decimal("7.5")),
        (date(2024, 5, 27), "P9", -1, -1, False, None),
    ]
    assert values(lake.rejected_stock.read(), "_reject_reason") == ["missing_depot"]
