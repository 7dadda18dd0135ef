import json
import os
from datetime import UTC, datetime

import pytest

from tests.comparison import assert_matches_specification
from tests.hostile_shop import EdgeCaseDataGenerator, write_extracts
from tests.rows import source, values
from tillhouse.cli import main
from tillhouse.plans.nightly import import_dimensions
from tillhouse.plans.verification import compute_control_totals
from tillhouse.sources.extracts import extract_path, extracts
from tillhouse.sources.schemas import ORDER_FIELDS
from tillhouse.storage.lock import LakeLockedError, exclusive_run
from tillhouse.warehouse.targets import FolderWarehouse


@pytest.fixture
def run(lake, capsys):
    def run_job(job, *args):
        main([job, "--lake", lake.root, "--run-day", "2024-07-01", *map(str, args)])
        return json.loads(capsys.readouterr().out)

    return run_job


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_extracts(tmp_path, EdgeCaseDataGenerator(2).tables())


def test_individual_jobs_match_nightly_run(spark, lake, run, data_dir):
    import_dimensions(
        lake, *extracts(spark, data_dir, "prior_dim_customer", "prior_dim_product")
    )
    run(
        "ingest-orders",
        "--input-path",
        extract_path(data_dir, "order_feed"),
        "--all-days",
    )
    run("ingest-customers", "--input-path", extract_path(data_dir, "crm_customers"))
    run("ingest-products", "--input-path", extract_path(data_dir, "product_catalog"))
    for job in ("bronze-gate", "silver-orders", "silver-customers", "silver-products"):
        run(job)
    run("dim-product", "--input-path", extract_path(data_dir, "product_categories"))
    for job in ("dim-customer", "dim-date", "fact-sales", "rekey", "export"):
        run(job)
    assert_matches_specification(
        compute_control_totals(lake, FolderWarehouse(lake)), "nightly_run", data_dir
    )


def test_nightly_run_continues_from_imported_state(run, data_dir):
    imported_count = run("adopt", "--extracts", data_dir)["rows_added"]
    fact_metrics = run("nightly", "--extracts", data_dir, "--incremental", "--as-of")[
        "fact_sales"
    ]
    assert (
        fact_metrics["inserted"]
        and fact_metrics["updated"] + fact_metrics["kept"] == imported_count
    )
    with pytest.raises(FileExistsError, match="in use"):
        run("adopt", "--extracts", data_dir)


def test_csv_ingestion_partitions_by_run_date(lake, run, tmp_path):
    record = "O1,,2024-01-15 10:00:00,P1,1,5,,,done"
    (tmp_path / "orders_1.csv").write_text(f"{','.join(ORDER_FIELDS)}\n{record}\n")
    assert run("ingest-orders", "--csv", "--input-path", tmp_path)["records_valid"] == 1
    assert lake.bronze_orders.snapshot().partitions() == {("2024-07-01",)}


def test_all_days_ingests_files_once_and_partitions_by_modification_date(
    lake, run, tmp_path
):
    csv_path = tmp_path / "orders_1.csv"
    csv_path.write_text(
        f"{','.join(ORDER_FIELDS)}\nO1,,2024-01-15 10:00:00,P1,1,5,,,done\n"
    )
    modified_at = datetime(2024, 1, 16, tzinfo=UTC).timestamp()
    os.utime(csv_path, (modified_at, modified_at))
    command = ("ingest-orders", "--csv", "--all-days", "--input-path", tmp_path)
    assert [run(*command)["records_valid"] for _ in range(2)] == [1, 0]
    assert lake.bronze_orders.snapshot().partitions() == {("2024-01-16",)}


def test_reingesting_landing_folder_preserves_corrections(lake, run, tmp_path):
    def write_orders_csv(filename, quantity):
        records = [
            f"O{n},,2024-01-15 10:00:00,P1,{quantity},5,,,done" for n in range(20)
        ]
        (tmp_path / filename).write_text("\n".join([",".join(ORDER_FIELDS), *records]))

    command = ("ingest-orders", "--csv", "--input-path", tmp_path)
    write_orders_csv("orders_1.csv", 1)
    run(*command)
    write_orders_csv("orders_2.csv", 2)
    assert run(*command, "--run-day", "2024-07-02")["records_loaded_before"] == 20
    write_orders_csv("orders_1.csv", 1)
    assert run(*command, "--all-days")["records_loaded_before"] == 40
    run("silver-orders")
    assert lake.bronze_orders.read().count() == 40
    assert [row.quantity for row in lake.silver_orders.read().collect()] == [2] * 20


def test_nightly_run_ingests_landing_files(lake, run, data_dir, tmp_path):
    # Synthetic API responses: one complete and one truncated.
    response = json.dumps(
        {"data": [{"customer_id": "C1", "city": "oldtown"}]}, indent=1
    )
    (tmp_path / "page_1.json").write_text(response)
    (tmp_path / "page_2.json").write_text(response[:-3])
    record = "O1,C1,2024-01-15 10:00:00,P1,1,5,,,done"
    (tmp_path / "orders_1.csv").write_text(f"{','.join(ORDER_FIELDS)}\n{record}\n")

    landing_args = ("--order-files", tmp_path, "--page-files", tmp_path)
    stage_metrics = run("nightly", "--extracts", data_dir, *landing_args)
    assert stage_metrics["bronze_customers"]["pages_rejected"] == 1
    assert values(lake.fact_sales.read(), "order_id", "customer_key") == [("O1", 1)]
    assert (
        run("ingest-customers", "--json", "--input-path", tmp_path)["rows_loaded"] == 0
    )


def test_imported_state_supports_repair_backfill_marts_and_listing(
    spark, run, data_dir
):
    run("adopt", "--extracts", data_dir)
    assert run("dim-customer-repair")["repaired_rows"] > 0
    assert (
        run("backfill", "--input-path", extract_path(data_dir, "legacy_orders"))[
            "added"
        ]
        > 0
    )
    assert run("marts", "top_customers") == {"top_customers": 10}
    tables = run("tables", "--versions-kept", 1)
    assert spark.read.parquet(*tables["marts/top_customers"]["current"]).count() == 10
    assert len(tables["gold/dim_customer"]["superseded"]) == 1


def test_ingests_product_catalog_over_jdbc(run, database, tmp_path):
    database.append("gold.catalog", source("product_catalog", {}))
    properties_path = tmp_path / "connection.json"
    properties_path.write_text(
        json.dumps({"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    )
    jdbc_args = ("--jdbc-url", database.url, "--jdbc-properties", properties_path)
    assert (
        run("ingest-products", "--input-path", "gold.catalog", *jdbc_args)[
            "rows_loaded"
        ]
        == 1
    )


def test_stream_and_query_commands_write_results(lake, run, data_dir, tmp_path):
    source("events", {"event_id": 1}).write.parquet(str(tmp_path / "clicks"))
    assert run("stream", "events", "--landing", tmp_path / "clicks") == {
        "last_batch": 0
    }
    assert run("query", "top_customers", "--extracts", data_dir)["rows"] == 10
    assert (
        lake.rejected_events.exists() and lake.table("results/top_customers").exists()
    )


def test_job_fails_when_lake_is_locked(lake, run):
    with exclusive_run(lake, "night"), pytest.raises(LakeLockedError):
        run("dim-date")
