from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from tests.rows import source, values
from tillhouse.bronze.customers import parsed_customers
from tillhouse.bronze.orders import load_orders
from tillhouse.gold import daily_summary, dim_customer, dim_date, fact_sales
from tillhouse.gold.customer_history import build_versions_by_ingestion_date
from tillhouse.gold.dim_customer import (
    OPEN_END_DATE,
    HistoryPolicy,
    update_dim_customer,
)
from tillhouse.gold.dim_product import update_dim_product
from tillhouse.gold.rekey import rekey_facts
from tillhouse.gold.repair import repair_dim_customer
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.quality.star import find_history_violations
from tillhouse.silver.customers import customers_from_crm
from tillhouse.silver.orders import build_silver_orders_job, orders_from_feed
from tillhouse.storage.upkeep import find_obsolete_paths

pytestmark = pytest.mark.usefixtures("spark")


def march_date(day):
    return date(2024, 3, day)


def merge_customers(lake, day, *records, **policy_options):
    customers = customers_from_crm(source("crm_customers", *records))
    return update_dim_customer(
        lake, customers, march_date(day), HistoryPolicy(**policy_options)
    )


def test_scd2_creates_new_version_when_attribute_reverts(lake):
    for day, city in enumerate(["Oldtown", "Newtown", "Newtown", "Oldtown"], 1):
        merge_customers(lake, day, {"city": city})
    assert values(
        lake.dim_customer.read(), "customer_key", "city", *dim_customer.VALIDITY_COLUMNS
    ) == [
        (1, "Oldtown", march_date(1), march_date(2), False, 1),
        (2, "Newtown", march_date(2), march_date(4), False, 2),
        (3, "Oldtown", march_date(4), OPEN_END_DATE, True, 3),
    ]


def test_merge_detects_changes_despite_hash_collisions_and_is_idempotent(lake):
    before = [{"email": None}, {"customer_id": "C2", "city": "1|2", "country": "3"}]
    after = [{"email": ""}, {"customer_id": "C2", "city": "1", "country": "2|3"}]
    merge_customers(lake, 1, *before)
    first_metrics, retry_metrics = (
        merge_customers(lake, 2, *after, {"customer_id": "C3"}) for _ in range(2)
    )
    assert [first_metrics[kind] for kind in ("new", "changed", "unchanged")] == [
        1,
        2,
        0,
    ]
    assert [retry_metrics[kind] for kind in ("new", "changed", "unchanged")] == [
        0,
        0,
        3,
    ]
    assert [
        retry_metrics[f"{kind}_rows"] for kind in ("total", "current", "historical")
    ] == [5, 3, 2]
    current_df = lake.dim_customer.read().where("is_current")
    assert values(current_df, "customer_key", "customer_id") == [
        (3, "C3"),
        (4, "C1"),
        (5, "C2"),
    ]


def test_name_overwrites_and_soft_deletes_are_opt_in(lake):
    merge_customers(lake, 1, {}, {"customer_id": "C2"})
    renamed = {"first_name": None, "last_name": "Ray"}
    options = {"overwrite_names": True, "expire_deleted": True}
    runs = [
        merge_customers(lake, 2, renamed),
        *(merge_customers(lake, 3, renamed, **options) for _ in range(2)),
    ]
    change_counts = [(run["renamed_rows"], run["closed_customers"]) for run in runs]
    assert change_counts == [(0, 0), (1, 1), (0, 0)]
    assert values(
        lake.dim_customer.read(), "customer_id", "full_name", "expiry_date"
    ) == [
        ("C1", "Ann Ray", OPEN_END_DATE),
        ("C2", "Ann Lee", march_date(3)),
    ]


def test_tracked_columns_are_configurable(lake):
    merge_customers(lake, 1, {})
    assert (
        merge_customers(lake, 2, {"last_name": "Ray"}, tracked=["last_name"])["changed"]
        == 1
    )


def test_corrupt_dimension_fails_merge_without_reinitializing_table(lake, tmp_path):
    merge_customers(lake, 1, {})
    for file in tmp_path.glob("lake/gold/dim_customer/data/*/*.parquet"):
        file.write_text("made unreadable for the test")
    with pytest.raises(Py4JJavaError):
        merge_customers(lake, 2, {})
    assert lake.dim_customer.snapshot().version == 1


def test_history_replay_matches_incremental_merges(lake):
    updates = [
        ("C2", 1, 5, "A"),
        ("C1", 2, 5, "A"),
        ("C2", 2, 6, "B"),
        ("C3", 2, 5, "A"),
    ]
    updates += [("C1", 3, 4, "Stale"), ("C2", 3, 7, "A"), ("C3", 3, 7, "A")]
    records = [
        {
            "customer_id": customer_id,
            "fetched_at": datetime(2024, 3, fetch_day),
            "last_updated": f"2024-01-0{update_day}T00:00:00",
            "city": city,
        }
        for customer_id, fetch_day, update_day, city in updates
    ]
    for day in (1, 2, 3):
        merge_customers(
            lake,
            day,
            *(record for record in records if record["fetched_at"].day <= day),
        )
    replayed_df = build_versions_by_ingestion_date(
        parsed_customers(source("crm_customers", *records))
    )
    assert values(replayed_df) == values(
        lake.dim_customer.read(), *dim_customer.COLUMNS
    )


def test_repair_uses_crm_and_version_numbers_to_distinguish_corruption_from_deletes(
    lake,
):
    expired_fields = {"expiry_date": march_date(9), "is_current": False}
    versions = source(
        "prior_dim_customer",
        {},
        {
            "customer_key": 2,
            "effective_date": march_date(1),
            "expiry_date": march_date(2),
            "version": 3,
        },
        {
            "customer_key": 3,
            "effective_date": march_date(5),
            "is_current": False,
            "version": 5,
        },
        {"customer_key": 4, "customer_id": "deleted", **expired_fields},
        {"customer_key": 5, "customer_id": "damaged", **expired_fields},
        {"customer_key": 6, "customer_id": "returned", **expired_fields},
        {
            "customer_key": 7,
            "customer_id": "returned",
            "effective_date": march_date(20),
            "version": 2,
        },
    )
    lake.dim_customer.replace(versions)
    crm_df = source(
        "crm_customers", {}, {"customer_id": "damaged"}, {"customer_id": "returned"}
    )
    first_metrics, retry_metrics = (repair_dim_customer(lake, crm_df) for _ in range(2))
    assert (first_metrics["repaired_rows"], retry_metrics["repaired_rows"]) == (4, 0)
    assert first_metrics["unmended"] == {"no_current": 1, "gap": 1}
    repaired_df = lake.dim_customer.read()
    assert values(repaired_df.where("is_current"), "customer_key") == [3, 5, 7]
    violations = values(find_history_violations(repaired_df), "violation", "first_key")
    assert violations == [("gap", 7), ("no_current", 4)]


def test_product_surrogate_keys_are_stable_across_catalog_changes(lake):
    categories = source(
        "product_categories", {"category_id": 1, "category_name": "Home"}
    )
    for product_ids in (["P5", "P7"], ["P1", "P7"], ["P1", "P7"]):
        catalog = source(
            "product_catalog",
            *({"product_id": p, "category_id": 1} for p in product_ids),
        )
        update_dim_product(lake, catalog, categories)
    assert values(
        lake.dim_product.read(), "product_key", "product_id", "category_l1"
    ) == [
        (1, "P5", "Home"),
        (2, "P7", "Home"),
        (3, "P1", "Home"),
    ]


def test_dim_product_with_duplicate_ids_is_not_published(lake):
    with pytest.raises(ConstraintViolation, match="repeated product_id"):
        update_dim_product(
            lake, source("product_catalog", {}, {}), source("product_categories")
        )
    assert not lake.dim_product.exists()


def test_dim_date_inserts_only_missing_dates(lake):
    orders = source("order_history", {}, {"order_date": datetime(2042, 3, 17, 9)})
    assert [dim_date.build_dim_date(lake)["inserted"] for _ in range(2)] == [4018, 0]
    assert [
        dim_date.add_missing_order_dates(lake, orders)["inserted"] for _ in range(2)
    ] == [1, 0]
    day = lake.dim_date.read().where("date_key = 20210103").first()
    assert (day.day_of_week, day.day_name, day.week_of_year) == (7, "Sunday", 53)
    assert day.is_weekend is True


def test_facts_use_current_or_point_in_time_customer_key():
    versions = source(
        "prior_dim_customer",
        {"expiry_date": march_date(1), "is_current": False},
        {"customer_key": 2, "effective_date": march_date(1)},
    )
    guest_order = {"order_id": "O2", "customer_id": None, "product_id": "P9"}
    silver_orders = orders_from_feed(source("order_feed", {}, guest_order))
    products = source("prior_dim_product", {})
    for as_of, expected_key in [(False, 2), (True, 1)]:
        facts = fact_sales.build_sales_facts(
            silver_orders, versions, products, as_of=as_of
        )
        assert values(facts, "customer_key", "product_key", "tax_amount") == [
            (-1, -1, Decimal("0.8")),
            (expected_key, 1, Decimal("0.8")),
        ]


def test_fact_upsert_moves_orders_across_partitions_and_is_idempotent(lake):
    newer_version = {
        "order_id": "O2",
        "order_date": datetime(2023, 5, 1),
        "delivered_at": datetime(2025, 1, 1),
    }
    fact_sales.import_history(lake, source("order_history", {}, newer_version))
    may_folders = lake.fact_sales.snapshot().only({("2023", "5")}).folders
    silver_orders = orders_from_feed(
        source("order_feed", {}, {"order_id": "O2"}, {"order_id": "O3"})
    )
    dimensions = source("prior_dim_customer"), source("prior_dim_product")
    facts = fact_sales.build_sales_facts(silver_orders, *dimensions)

    metrics = fact_sales.upsert_fact_sales(lake, facts, "b")
    assert metrics == {"inserted": 1, "updated": 1, "kept": 1}
    merged_rows = values(lake.fact_sales.read())
    fact_sales.upsert_fact_sales(lake, facts, "b")
    assert values(lake.fact_sales.read()) == merged_rows
    expected_partitions = {("2023", "5", "20230501"), ("2024", "1", "20240115")}
    assert lake.fact_sales.snapshot().partitions() == expected_partitions
    assert lake.fact_sales.snapshot().only({("2023", "5")}).folders == may_folders


def test_rekey_resolves_late_arriving_dimensions_and_is_idempotent(lake):
    guest_order = {
        "customer_id": None,
        "customer_key": -1,
        "order_date": datetime(2023, 5, 1),
    }
    unresolved_order = {"customer_key": -1, "product_key": 99}
    orders = [unresolved_order, {"order_id": "O2"}, {"order_id": "O3", **guest_order}]
    fact_sales.import_history(lake, source("order_history", *orders))
    before = lake.fact_sales.snapshot()
    dimensions = source("prior_dim_customer", {}), source("prior_dim_product", {})

    repairs, metrics = rekey_facts(lake, *dimensions)
    assert values(repairs) == [("O1", 20230115, -1, 1, 99, 1)]
    assert metrics == {"repaired": 1, "still_unknown": 1}
    after = lake.fact_sales.snapshot()
    key_columns = ("customer_key", "product_key")
    assert values(after.read(), "order_id", *key_columns) == [
        ("O1", 1, 1),
        ("O2", 1, 1),
        ("O3", -1, 1),
    ]
    assert values(after.read().drop(*key_columns)) == values(
        before.read().drop(*key_columns)
    )
    assert after.without(before).partitions() == {("2023", "1", "20230115")}

    assert rekey_facts(lake, *dimensions)[1]["repaired"] == 0
    assert lake.fact_sales.snapshot() == after


def test_summary_refresh_moves_corrected_order_without_reprocessing_others(lake):
    history = source("order_history", {})
    other_orders = [{"order_id": f"N{number}"} for number in range(9)]

    def ingest_and_refresh(delivery_day, *records):
        feed_records = [
            {**record, "delivered_at": datetime(2024, 3, delivery_day)}
            for record in records
        ]
        load_orders(lake, source("order_feed", *feed_records))
        build_silver_orders_job(lake).catch_up("b")
        versions_applied = daily_summary.refresh_summary(lake, history)[
            "versions_applied"
        ]
        return versions_applied, values(
            lake.daily_sales.read(), "date_key", "order_count", "net_amount"
        )

    assert ingest_and_refresh(1, {"quantity": "2"}, *other_orders) == (
        10,
        [(20240115, 10, 110)],
    )
    corrected_summary = [(20240115, 9, 90), (20240116, 1, 20)]
    assert ingest_and_refresh(
        2, {"order_date": "2024-01-16 10:00:00", "quantity": "2"}
    ) == (2, corrected_summary)
    assert ingest_and_refresh(3) == (0, corrected_summary)

    lake.silver_orders.replace(lake.silver_orders.read())
    obsolete_without_consumers = set(find_obsolete_paths(lake.silver_orders, 1))
    assert obsolete_without_consumers > set(
        find_obsolete_paths(lake.silver_orders, 1, [lake.daily_sales])
    )


def test_fact_upsert_rewrites_only_affected_daily_partition(lake):
    january_orders = [
        {"order_id": f"O{n}", "order_date": datetime(2023, 1, n % 28 + 1)}
        for n in range(56)
    ]
    fact_sales.import_history(lake, source("order_history", *january_orders))
    before = lake.fact_sales.snapshot()
    corrected_df = source("order_history", {**january_orders[3], "quantity": 5})
    fact_sales.upsert_fact_sales(lake, fact_sales.with_measures(corrected_df), "b")
    rewritten_df = lake.fact_sales.snapshot().without(before).read()
    assert values(rewritten_df, "order_id", "quantity") == [("O3", 5), ("O31", 1)]
    assert lake.fact_sales.read().count() == 56
