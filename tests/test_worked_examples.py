"""Test queries on small inputs against hand-calculated results. All people are fictional."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.hostile_shop import write_extracts
from tests.rows import source
from tillhouse.catalog import all_queries
from tillhouse.sources.extracts import extract_path

JANUARY = date(2023, 1, 1)
MARCH = date(2023, 3, 1)
MARCH_TIMESTAMP = datetime(2023, 3, 31, 23, 59)
FIRST_NIGHT = datetime(2024, 3, 1)
SECOND_NIGHT = datetime(2024, 3, 2)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on extracts containing only the given rows."""

    def run_query(name, **tables):
        data_dir = write_extracts(tmp_path, {})
        for table_name, rows in tables.items():
            pq.write_table(
                source(table_name, *rows).toArrow(), extract_path(data_dir, table_name)
            )
        return all_queries()[name](spark, data_dir).collect()

    return run_query


def make_order_history(*orders):
    """Build order history rows, defaulting to one unit at 10.00 ordered by C1 in January 2023."""
    return [{"order_id": f"H{i}", **order} for i, order in enumerate(orders)]


def test_scorecard_counts_guest_orders_but_excludes_guests_from_buyers(run):
    free_order = {"order_date": MARCH_TIMESTAMP, "unit_price": 0}
    orders = make_order_history(
        {"quantity": 3, "discount_pct": Decimal("0.5"), "status": "cancelled"},
        {"customer_id": None, "status": "Cancelled"},
        free_order,
        {**free_order, "customer_id": "c1"},
    )
    assert_same_rows(
        run("kpi_scorecard", order_history=orders),
        [(JANUARY, 2, 25, 12.5, 1, 1, 0.375, 0.5), (MARCH, 2, 0, 0.0, 2, 1, None, 0.0)],
    )


def test_revenue_rolls_up_by_month_year_and_grand_total(run):
    discounted = {
        "order_date": MARCH_TIMESTAMP,
        "quantity": 5,
        "discount_pct": Decimal("0.2"),
    }
    orders = make_order_history(
        {}, discounted, {"order_date": datetime(2022, 1, 1), "unit_price": 25}
    )
    assert_same_rows(
        run("revenue_rollup", order_history=orders),
        [
            (0, 2022, 1, 1, 1, 25, 0, 25, 2),
            (0, 2023, 1, 1, 1, 10, 0, 10, Decimal("0.8")),
            (0, 2023, 3, 1, 5, 50, 10, 40, Decimal("3.2")),
            (1, 2022, None, 1, 1, 25, 0, 25, 2),
            (1, 2023, None, 2, 6, 60, 10, 50, 4),
            (3, None, None, 3, 7, 85, 10, 75, 6),
        ],
    )


def test_aov_uses_segment_of_stored_customer_key(run):
    versions = [
        {"segment": "Silver", "is_current": False},
        {"customer_key": 2},
        {"customer_key": 3, "customer_id": "C2", "segment": None},
    ]
    orders = make_order_history(
        {}, {"quantity": 2}, *({"customer_key": key} for key in (3, -1, 99))
    )
    assert_same_rows(
        run("aov_by_segment", order_history=orders, prior_dim_customer=versions),
        [("Silver", 2, 30, 15.0), ("Unknown", 3, 30, 10.0)],
    )


def test_product_performance_ranks_ties_equally_and_includes_unsold_products(run):
    products = [
        {"cost_price": 4},
        {"product_key": 2, "product_id": "P2", "cost_price": 1},
    ]
    orders = make_order_history({}, {}, {"product_id": "P9", "quantity": 2})
    assert_same_rows(
        run("product_performance", order_history=orders, prior_dim_product=products),
        [
            ("P1", "Lamp", None, 2, 2, 20, 8, 12, 1),
            ("P9", None, None, 1, 2, 20, None, None, 1),
            ("P2", "Lamp", None, 0, 0, 0, 0, 0, 3),
        ],
    )


def test_top_products_break_ties_by_id_and_report_share_of_category_total(run):
    tied_orders = [{"product_id": product_id} for product_id in "aBCDE"]
    orders = make_order_history(
        *tied_orders, {"product_id": "z", "quantity": 5}, {"unit_price": 0}
    )
    products = [{"category_l1": "Home"}]
    assert_same_rows(
        run(
            "top_products_by_category", order_history=orders, prior_dim_product=products
        ),
        [
            (JANUARY, "Home", 1, "P1", 1, 0, None),
            (JANUARY, "Unknown", 1, "z", 5, 50, 0.5),
            *(
                (JANUARY, "Unknown", rank, product, 1, 10, 0.1)
                for rank, product in enumerate("BCDE", 2)
            ),
        ],
    )


def test_inventory_cover_uses_latest_then_lowest_depot_count_and_four_weeks_of_sales(
    run,
):
    counts = [
        dict(
            product_id=product,
            depot=depot,
            counted_at=datetime(2024, 6, day),
            on_hand=on_hand,
        )
        for product, depot, day, on_hand in [
            ("P1", "north", 1, 1),
            (" P1", "north", 8, 12),
            ("P1", "north", 8, 15),
            ("P1", "north", 9, None),
            ("P1", "south", 1, -2),
            ("P1", "south", 1, -2),
            ("P2", "north", 1, 7),
        ]
    ]
    times = ["06-02 23:59:59", "06-03 00:00:00", "06-30 23:59:59", "07-01 00:00:00"]
    feed = [{"order_id": time, "order_date": f"2024-{time}"} for time in times]
    assert_same_rows(
        run("inventory_cover", stock_counts=counts, order_feed=feed),
        [("P1", 2, 10, 2, 140.0), ("P2", 1, 7, 0, None)],
    )


def test_category_sales_count_subtree_once_despite_cycles(run):
    parents = {1: None, 2: 1, 3: 4, 4: 3, 5: 99}
    tables = {
        "product_categories": [
            {"category_id": c, "parent_id": p} for c, p in parents.items()
        ],
        "product_catalog": [
            {"category_id": 2},
            {"product_id": "P1 ", "category_id": 3},
        ],
        "order_history": make_order_history({}, {}, {"product_id": "P1 "}),
    }
    assert_same_rows(
        run("category_tree_sales", **tables),
        [
            (1, None, 1, 0, 1, 2, 20),
            (2, None, 1, 1, 1, 2, 20),
            (3, None, None, None, 1, 1, 10),
            (4, None, None, None, 1, 1, 10),
            (5, None, None, None, 0, 0, 0),
        ],
    )


def test_customer_overview_deduplicates_orders_and_prefers_silver_on_ties(run):
    tables = {
        "order_history": make_order_history(
            {"delivered_at": FIRST_NIGHT}, {"product_id": "P2", "quantity": 3}
        ),
        "order_feed": [
            {"order_id": "H0", "quantity": "3"},
            {"order_id": "A", "customer_id": "C3"},
            {"order_id": "B", "customer_id": " "},
        ],
        "crm_customers": [{}, {"customer_id": "C2"}],
    }
    order_ts = datetime(2024, 1, 15, 10)
    assert_same_rows(
        run("customer_overview", **tables),
        [
            (
                "C1",
                True,
                "Ann Lee",
                "Gold",
                "Norland",
                2,
                60,
                datetime(2023, 1, 15),
                order_ts,
                "P1",
            ),
            ("C2", True, "Ann Lee", "Gold", "Norland", 0, 0, None, None, None),
            ("C3", False, None, None, None, 1, 10, order_ts, order_ts, "P1"),
        ],
    )


def test_lifetime_value_accumulates_across_surrogate_keys_and_skips_inactive_months(
    run,
):
    orders = make_order_history(
        {},
        {},
        {"order_date": MARCH_TIMESTAMP, "customer_key": 7},
        {"customer_id": None},
    )
    assert_same_rows(
        run("customer_lifetime_value", order_history=orders),
        [("C1", JANUARY, 2, 20, 2, 20), ("C1", MARCH, 1, 10, 3, 30)],
    )


def test_segment_migration_orders_same_day_changes_by_version(run):
    versions = [
        {
            "customer_key": 9 - version,
            "version": version,
            "segment": segment,
            "effective_date": MARCH,
        }
        for version, segment in enumerate(["Gold", None, "Unknown", "Gold", None], 1)
    ]
    assert_same_rows(
        run("segment_migration", prior_dim_customer=versions),
        [(MARCH, "Gold", "Unknown", 2, 1), (MARCH, "Unknown", "Gold", 1, 1)],
    )


def test_profile_distinguishes_null_blank_and_padded_values(run):
    statuses = [None, "", "  ", " a", "a", "a", "A", "\t", "😀😀😀"]
    rows = run(
        "order_feed_profile", order_feed=[{"status": status} for status in statuses]
    )
    profile = {row.column_name: row for row in rows}
    assert len(rows) == 9
    assert profile["status"] == (date(2024, 3, 1), "status", 9, 1, 2, 1, 7, 0, 3)
    assert profile["discount_pct"][2:] == (9, 9, 0, 0, 0, None, None)


def test_value_mappings_pair_raw_values_with_normalized_silver_values(run):
    raw_values = [(" Done ", "10%"), (" Done ", "-5%"), ("10%", "15"), (None, None)]
    feed = [
        {"status": status, "discount_pct": pct, "quantity": "0"}
        for status, pct in raw_values
    ]
    assert_same_rows(
        run("order_value_mappings", order_feed=feed),
        [
            ("status", " Done ", "completed", None, 2),
            ("status", "10%", "10%", None, 1),
            ("discount_pct", "10%", None, Decimal("0.1"), 1),
            ("discount_pct", "-5%", None, Decimal("0.05"), 1),
            ("discount_pct", "15", None, None, 1),
        ],
    )


def test_reconciliation_reports_order_month_change_and_rounding_difference(run):
    half_off = {"unit_price": "0.05", "discount_pct": "50%"}
    correction = {
        **half_off,
        "order_date": "2024-02-01 10:00:00",
        "delivered_at": SECOND_NIGHT,
    }
    net = Decimal("0.025")
    assert_same_rows(
        run(
            "layer_reconciliation",
            order_feed=[{}, correction, correction, {"quantity": "0"}],
        ),
        [
            (2024, 1, 1, 0, 1, 10, 0, 10, 0, 0),
            (2024, 2, 2, 1, 1, 2 * net, net, net, Decimal("0.03"), Decimal("0.005")),
        ],
    )


def test_quality_report_flags_each_issue_only_after_deduplication(run):
    issue_overrides = {
        "missing_email": {"email": " "},
        "bad_email": {"email": "a@b@shop.example"},
        "defaulted_segment": {"segment": "gold"},
        "missing_name": {"last_name": ""},
        "missing_place": {"country": None},
        "bad_dates": {"registration_date": "2020-02-30"},
    }
    records = [
        {"customer_id": issue, **fields} for issue, fields in issue_overrides.items()
    ]
    records += [
        {"segment": "New"},
        {"email": None, "last_updated": "2023-01-01T00:00:00"},
    ]
    assert_same_rows(
        run("customer_quality_report", crm_customers=records),
        [(issue, issue, FIRST_NIGHT) for issue in issue_overrides],
    )


def test_customer_stats_compute_max_version_and_max_key_independently(run):
    versions = [
        {"version": 3},
        {"customer_key": 8, "is_current": False},
        {"customer_key": 5, "customer_id": "c1", "is_current": False},
    ]
    assert_same_rows(
        run("dim_customer_stats", prior_dim_customer=versions),
        [("C1", 2, 1, 1, 3, 8), ("c1", 1, 0, 1, 1, 5), (None, 3, 1, 2, 3, 8)],
    )
    assert run("dim_customer_stats") == [(None, 0, 0, 0, 0, 0)]


def test_coverage_distinguishes_guests_from_unknown_and_orphaned_keys(run):
    orders = make_order_history(
        {},
        {"customer_id": None, "customer_key": -1},
        {"customer_key": -1},
        {"customer_key": 9, "product_key": 9},
        {"order_date": MARCH_TIMESTAMP, "unit_price": 0, "product_key": -1},
    )
    tables = {
        "order_history": orders,
        "prior_dim_customer": [{}],
        "prior_dim_product": [{}],
    }
    assert_same_rows(
        run("unknown_member_coverage", **tables),
        [(JANUARY, 4, 1, 2, 1, 40, 10, 0.25), (MARCH, 1, 0, 0, 1, 0, 0, None)],
    )


def test_duplicate_key_check_trims_only_order_and_product_ids(run):
    tables = {
        "order_feed": [
            {"order_id": key} for key in ("A", " A", "a", "", " ", None, None)
        ],
        "product_catalog": [{}, {"product_id": "P1 "}],
        "crm_customers": [{}, {}, {"customer_id": "C1 "}],
        "prior_dim_customer": [{}, {"customer_key": 2, "is_current": False}],
    }
    assert_same_rows(
        run("duplicate_key_gate", **tables),
        [
            ("order_feed", "A", 2),
            ("order_feed", "", 2),
            ("product_catalog", "P1", 2),
            ("crm_customers", "C1", 2),
        ],
    )


def test_rejects_are_deduplicated_across_files_with_null_distinct_from_empty(run):
    invalid = {"quantity": "0", "status": None}
    duplicate = {**invalid, "file_name": "orders_2.csv", "delivered_at": SECOND_NIGHT}
    rows = run(
        "distinct_rejects",
        order_feed=[{}, invalid, invalid, duplicate, {**invalid, "status": ""}],
    )
    assert_same_rows(
        [row[-4:] for row in rows],
        [(None, 3, FIRST_NIGHT, SECOND_NIGHT), ("", 1, FIRST_NIGHT, FIRST_NIGHT)],
    )


def test_order_file_report_accounts_for_every_record(run):
    # The malformed records are synthetic test data.
    valid_record = 'O1,,2024-01-15 10:00:00,P1,1,5,,"two\nlines",done'
    files = {
        "orders_1.csv": [
            "",
            "header",
            valid_record,
            valid_record,
            "",
            "too,short",
            ",,,,,,,,",
        ],
        "orders_2.csv": ["header"],
        "Orders_3.csv": ["header", valid_record],
    }
    records = [
        {
            "file_name": name,
            "record_no": i,
            "record_text": text,
            "delivered_at": FIRST_NIGHT,
        }
        for name, raw_records in files.items()
        for i, text in enumerate(raw_records)
    ]
    assert_same_rows(
        run("order_file_report", order_csv=records),
        [("orders_1.csv", 4, 1, 1, 2, 0.25), ("orders_2.csv", 0, 0, 0, 0, None)],
    )


def test_change_detection_compares_only_tracked_columns_of_highest_current_key(run):
    versions = [
        {"city": "Elsewhere"},
        {"customer_key": 2},
        {"customer_key": 3, "customer_id": "C2", "email": None},
        {"customer_key": 4, "customer_id": "C3"},
        {"customer_key": 5, "customer_id": "C4", "is_current": False},
    ]
    records = [
        {"last_name": "Other", "street": "2 Lane"},
        {"customer_id": "C2", "email": "", "country": "Southland"},
        {"customer_id": "C4"},
    ]
    assert_same_rows(
        run(
            "customer_change_detection",
            prior_dim_customer=versions,
            crm_customers=records,
        ),
        [
            ("C1", "unchanged", None, 2),
            ("C2", "changed", "email,country", 3),
            ("C3", "absent", None, 4),
            ("C4", "new", None, None),
        ],
    )


def test_catalog_changes_exclude_unchanged_products(run):
    existing_products = [
        {},
        {"product_key": 2, "product_id": "P2", "list_price": 5},
        {"product_key": 3, "product_id": "P3", "list_price": 6},
    ]
    catalog = [{}, {"product_id": "P2", "product_name": "LAMP"}]
    catalog += [{"product_id": "P4", "list_price": 7}]
    assert_same_rows(
        run(
            "product_catalog_changes",
            prior_dim_product=existing_products,
            product_catalog=catalog,
        ),
        [
            ("P2", "changed", "product_name,list_price", 5, None),
            ("P3", "removed", None, 6, None),
            ("P4", "added", None, None, 7),
        ],
    )
