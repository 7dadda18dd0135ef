"""Test data quality reports against hand-computed results. People and addresses are fictitious."""

from datetime import date, datetime

import pytest

from tests.hostile_shop import write_extracts
from tests.rows import source, values
from tillhouse.bronze.orders import valid_orders
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.quality import customers, gates, order_feed, order_flow, queries, star

pytestmark = pytest.mark.usefixtures("spark")


def make_order_records(*records):
    """Build an order feed from (delivery day in January 2024, field overrides) pairs."""
    rows = (
        {"delivered_at": datetime(2024, 1, day), **overrides}
        for day, overrides in records
    )
    return source("order_feed", *rows)


def test_change_log_distinguishes_corrections_from_resends():
    bronze_df = valid_orders(
        make_order_records((16, {}), (16, {}), (17, {}), (18, {"quantity": "3"}))
    )
    assert values(
        order_flow.build_change_log(bronze_df),
        "delivery_no",
        "change_type",
        "net_change",
    ) == [
        (1, "new", 10),
        (2, "resent", 0),
        (3, "changed", 20),
    ]


def test_late_arrivals_are_based_on_first_delivery_only():
    bronze_df = valid_orders(
        make_order_records((16, {}), (25, {}), (18, {"order_id": "O2"}))
    )
    assert values(order_flow.summarize_late_arrivals(bronze_df)) == [
        (20240115, 2, 1, 10, 3, 0.5)
    ]


def test_flags_missing_deliveries_volume_anomalies_and_high_reject_rates():
    valid_counts_by_day = {1: 4, 2: 4, 3: 5, 5: 1, 6: 9, 7: 2, 8: 4}
    records = [
        (day, {}) for day, count in valid_counts_by_day.items() for _ in range(count)
    ]
    counts_df = order_feed.nightly_counts(
        make_order_records(*records, *[(7, {"quantity": "0"})] * 2)
    )
    assert values(
        order_feed.detect_anomalous_nights(counts_df), "ingestion_date", "alert"
    ) == [
        (date(2024, 1, 4), "no_delivery"),
        (date(2024, 1, 5), "few_records"),
        (date(2024, 1, 6), "many_records"),
        (date(2024, 1, 7), "many_rejects"),
    ]


def test_stalled_feed_is_flagged_daily_through_run_date():
    counts_df = order_feed.nightly_counts(
        make_order_records((1, {}), (2, {})), until=date(2024, 1, 20)
    )
    assert values(
        order_feed.detect_anomalous_nights(counts_df), "ingestion_date", "alert"
    ) == [(date(2024, 1, day), "no_delivery") for day in range(3, 21)]


def test_identity_resolution_matches_on_email_or_household_and_ignores_placeholders():
    accounts = [
        ("A", " Ann@shop.example", "1 Lane"),
        ("B", "ann@shop.example", "2 Lane"),
        ("C", "none@shop.invalid", "2 LANE "),
        ("D", "none@shop.invalid", None),
        ("E", None, None),
    ]
    records = [
        dict(zip(("customer_id", "email", "street"), account)) for account in accounts
    ]
    assert values(customers.resolve_identities(source("crm_customers", *records))) == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
        ("E", "E", 1),
    ]


def test_quality_gate_reports_empty_orders_and_raises_only_when_enforced(
    spark, tmp_path
):
    data_dir = write_extracts(tmp_path, {})
    assert values(queries.bronze_quality_gate(spark, data_dir), "passed") == [
        False,
        False,
    ]
    with pytest.raises(ConstraintViolation, match="not_empty"):
        queries.bronze_quality_gate(spark, data_dir, enforce=True)


def test_orphan_key_check_reports_status_per_dimension():
    facts_df = source(
        "order_history", {"customer_key": -1}, {"order_id": "O2", "product_key": 9}
    )
    dimensions = source("prior_dim_customer", {}), source("prior_dim_product", {})
    violations_df, statuses = gates.report_check_results(
        "keys",
        star.find_orphan_keys(facts_df, *dimensions),
        "dimension_name",
        ["customer", "product"],
    )
    assert values(violations_df) == [("product", 9, 1, "O2")]
    assert statuses == {"customer": "pass", "product": "fail"}
