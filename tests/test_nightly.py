from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.hostile_shop import EdgeCaseDataGenerator, write_extracts
from tests.rows import source, values
from tillhouse.gold.fact_sales import import_history
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans.nightly import (
    RunOptions,
    Sources,
    import_dimensions,
    run_nightly_pipeline,
)
from tillhouse.plans.verification import (
    RunStopped,
    simulate_crash_recovery,
    make_failure_listener,
)
from tillhouse.quality.gates import enforce_order_gate
from tillhouse.session import run_concurrently
from tillhouse.storage.lake import Lake
from tillhouse.storage.lock import LakeLockedError, exclusive_run
from tillhouse.warehouse.layout import DAILY_SALES, FACT_SALES
from tillhouse.warehouse.targets import FolderWarehouse

DAY = date(2024, 3, 1)
NONDETERMINISTIC_COLUMNS = ("_processed_at", "_updated_at", "created_at", "sale_key")


def sources(
    orders=({}, {"order_id": "O2", "customer_id": "C2"}, {"quantity": "0"}),
    customers=(),
):
    return Sources(
        source("order_feed", *orders),
        source("crm_customers", {"city": "Newtown"}, {"customer_id": "C2"}, *customers),
        source("product_catalog", {}),
        source("product_categories"),
    )


def seed_dimensions(lake):
    import_dimensions(
        lake, source("prior_dim_customer", {}), source("prior_dim_product", {})
    )
    return lake


def snapshot_tables(lake):
    tables = [table.read() for table in lake.standard_tables() if table.exists()]
    tables += [
        FolderWarehouse(lake).read(layout) for layout in (FACT_SALES, DAILY_SALES)
    ]
    return [values(df.drop(*NONDETERMINISTIC_COLUMNS)) for df in tables]


@pytest.mark.parametrize("incremental", [False, True])
def test_crash_recovery_matches_uninterrupted_run(spark, tmp_path, incremental):
    baseline_lake, recovery_lake = (
        seed_dimensions(Lake(spark, str(tmp_path / name))) for name in "ab"
    )
    inputs = sources()

    def run(lake, listener=None):
        options = RunOptions(incremental=incremental, listener=listener)
        run_nightly_pipeline(spark, lake.root, inputs, DAY, options=options)

    failure_points = [
        ("bronze/orders", "published"),
        ("silver/orders", "published"),
        ("gold/dim_customer", "published"),
        ("gold/fact_sales", "written"),
        ("gold/fact_sales", "published"),
        ("warehouse/fact_sales", "published"),
    ]
    run_concurrently(
        spark,
        lambda: run(baseline_lake),
        lambda: simulate_crash_recovery(
            lambda listener: run(recovery_lake, listener), failure_points
        ),
    )
    assert snapshot_tables(recovery_lake) == snapshot_tables(baseline_lake)


def test_restart_reruns_only_incomplete_stages(spark, lake):
    failing_options = RunOptions(
        listener=make_failure_listener("gold/fact_sales", "written")
    )
    with pytest.raises(RunStopped, match="stage fact_sales"):
        run_nightly_pipeline(spark, lake.root, sources(), DAY, "night", failing_options)
    assert not lake.fact_sales.exists()

    reports = run_nightly_pipeline(spark, lake.root, sources(), DAY, "night")
    rerun_stages = [
        stage for stage, metrics in reports.items() if metrics["status"] == "done"
    ]
    assert rerun_stages == [
        "fact_sales",
        "late_members",
        "warehouse_export",
        "daily_summary",
    ]
    assert reports["bronze_gate"] == {"status": "done before", "row_count": 2}
    assert (
        lake.bronze_orders.snapshot().version
        == lake.dim_customer.snapshot().version
        == 1
    )


def test_incremental_runs_preserve_history_and_existing_keys(spark, lake):
    import_history(seed_dimensions(lake), source("order_history", {"order_id": "old"}))
    options = RunOptions(incremental=True)
    run_nightly_pipeline(spark, lake.root, sources([{}]), DAY, options=options)

    next_run_at = datetime(2024, 3, 2)
    address_change = {
        "city": "Thirdtown",
        "last_updated": "2024-03-01T12:00:00",
        "fetched_at": next_run_at,
    }
    next_inputs = sources(
        [{}, {"order_id": "O2", "delivered_at": next_run_at}], [address_change]
    )
    reports = run_nightly_pipeline(
        spark, lake.root, next_inputs, next_run_at.date(), options=options
    )
    assert reports["fact_sales"] == {
        "status": "done",
        "inserted": 1,
        "updated": 0,
        "kept": 2,
    }
    exported_df = FolderWarehouse(lake).read(FACT_SALES)
    assert values(exported_df, "order_id", "customer_key") == [
        ("O1", 3),
        ("O2", 4),
        ("old", 1),
    ]


@pytest.mark.parametrize("as_of", [False, True])
def test_late_arriving_dimension_keys_are_resolved_on_next_run(spark, lake, as_of):
    options = RunOptions(incremental=True, as_of=as_of)
    first_inputs = sources([{"customer_id": "late", "product_id": "P9"}])
    run_nightly_pipeline(spark, lake.root, first_inputs, DAY, options=options)
    key_columns = ("customer_key", "product_key")
    assert values(lake.fact_sales.read(), *key_columns) == [(-1, -1)]

    next_run_at = datetime(2024, 3, 2)
    next_inputs = first_inputs._replace(
        customers=source(
            "crm_customers", {"customer_id": "late", "fetched_at": next_run_at}
        ),
        catalog=source("product_catalog", {}, {"product_id": "P9"}),
    )
    run_nightly_pipeline(
        spark, lake.root, next_inputs, next_run_at.date(), options=options
    )
    (customer_key,) = values(
        lake.dim_customer.read().where("customer_id = 'late'"), "customer_key"
    )
    for facts_df in (lake.fact_sales.read(), FolderWarehouse(lake).read(FACT_SALES)):
        assert values(facts_df, *key_columns) == [(customer_key, 2)]


def test_incremental_runs_match_single_full_run(spark, lake, tmp_path):
    data_dir = write_extracts(tmp_path, EdgeCaseDataGenerator(4).tables())
    all_inputs = Sources.from_extracts(spark, data_dir)
    full_run_lake = Lake(spark, str(tmp_path / "at_once"))

    def run_incrementally():
        for run_date in (date(2024, 3, 14), date(2024, 7, 2), date(2024, 7, 10)):
            inputs_to_date = all_inputs._replace(
                orders=all_inputs.orders.where(F.col("delivered_at") < run_date),
                customers=all_inputs.customers.where(F.col("fetched_at") < run_date),
            )
            run_nightly_pipeline(
                spark,
                lake.root,
                inputs_to_date,
                run_date,
                options=RunOptions(incremental=True),
            )

    def collect_results(target_lake):
        warehouse = FolderWarehouse(target_lake)
        # Surrogate keys depend on arrival order, so compare the natural keys they resolve to.
        joined_df = (
            warehouse.read(FACT_SALES)
            .join(target_lake.dim_customer.read(), "customer_key", "left")
            .join(target_lake.dim_product.read(), "product_key", "left")
        )
        tables = (
            joined_df.select("order_id", "customer_id", "product_id"),
            target_lake.bronze_orders.read(),
            target_lake.silver_customers.read().select(
                "customer_id", "_row_hash", "full_name"
            ),
            target_lake.refused_sales.read().select("order_id", "refusal"),
            warehouse.read(DAILY_SALES),
        )
        return list(map(values, tables))

    run_concurrently(
        spark,
        run_incrementally,
        lambda: run_nightly_pipeline(spark, full_run_lake.root, all_inputs, DAY),
    )
    expected = collect_results(full_run_lake)
    assert all(expected) and collect_results(lake) == expected


def test_full_run_preserves_imported_history(spark, lake):
    import_history(
        seed_dimensions(lake), source("order_history", {}, {"order_id": "old"})
    )
    run_nightly_pipeline(spark, lake.root, sources([{}]), DAY)
    assert values(lake.fact_sales.read(), "order_id", "order_year") == [
        ("O1", 2024),
        ("old", 2023),
    ]


def test_failed_quality_gate_stops_run_before_silver(spark, lake):
    with pytest.raises(ConstraintViolation, match="not_empty"):
        run_nightly_pipeline(spark, lake.root, sources([{"quantity": "0"}]), DAY)
    assert lake.rejected_orders.exists() and not lake.silver_customers.exists()
    with pytest.raises(ConstraintViolation, match="no_null_order_ids"):
        enforce_order_gate(source("order_feed", {}, {"order_id": None}))


def test_lake_lock_prevents_concurrent_runs(spark, lake):
    with exclusive_run(lake, "first"), pytest.raises(LakeLockedError):
        run_nightly_pipeline(spark, lake.root, sources(), DAY)
    assert not lake.bronze_orders.exists()


def test_partial_dimension_import_is_resumed(lake):
    lake.dim_customer.replace(source("prior_dim_customer", {"customer_key": 7}))
    seed_dimensions(lake)
    assert (
        values(lake.dim_customer.read(), "customer_key") == [7]
        and lake.dim_product.exists()
    )


def test_repeated_dimension_import_raises(lake):
    with pytest.raises(FileExistsError, match="history would be lost"):
        seed_dimensions(seed_dimensions(lake))
