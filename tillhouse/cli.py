"""Run warehouse jobs from a scheduler or a shell.

Each job prints its metrics as one line of JSON. A failed job exits with a non-zero status.
"""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import UTC, date, datetime
from pathlib import Path

from tillhouse.batch import Batch, Report
from tillhouse.bronze.customers import load_customer_pages, load_customers
from tillhouse.bronze.orders import load_order_extract, load_orders
from tillhouse.bronze.products import load_products, read_catalog
from tillhouse.catalog import all_queries
from tillhouse.gold.customer_history import replay_dimension
from tillhouse.gold.dim_customer import HistoryPolicy, update_dim_customer
from tillhouse.gold.dim_date import add_missing_order_dates, build_dim_date
from tillhouse.gold.dim_product import update_dim_product
from tillhouse.gold.fact_sales import (
    catch_up_fact_sales,
    import_history,
    rebuild_fact_sales,
)
from tillhouse.gold.rekey import rekey_facts
from tillhouse.gold.repair import repair_dim_customer
from tillhouse.plans.inventory import load_inventory
from tillhouse.plans.marts import publish_marts
from tillhouse.plans.nightly import (
    RunOptions,
    Sources,
    import_dimensions,
    run_nightly_pipeline,
)
from tillhouse.plans.replay import build_format_repairs, replay_rejected
from tillhouse.plans.rollback import roll_back_delivery
from tillhouse.quality.gates import enforce_order_gate
from tillhouse.session import build_session, local_mode_settings
from tillhouse.silver.customers import build_silver_customers_job
from tillhouse.silver.legacy import backfill_orders
from tillhouse.silver.orders import build_silver_orders_job, reprocess_day
from tillhouse.silver.products import rebuild_products
from tillhouse.silver.refinery import Refinery
from tillhouse.sources.crm_pages import read_page_files
from tillhouse.sources.database import Database
from tillhouse.sources.extracts import empty_extract, extract, extracts, read_extract
from tillhouse.sources.order_files import ORDER_FILE_PATTERN, read_order_files
from tillhouse.storage.lake import Lake
from tillhouse.storage.lock import exclusive_run
from tillhouse.storage.upkeep import compact, list_published_tables, find_obsolete_paths
from tillhouse.streaming import feeds, live_customers, live_orders, live_site
from tillhouse.streaming.ingest import FILES_PER_BATCH, start_stream
from tillhouse.warehouse.export import refresh_stale_daily_sales, export_gold
from tillhouse.warehouse.targets import FolderWarehouse, JdbcWarehouse, Warehouse

_BOOLEAN_FLAG = {"action": "store_true"}
_OPTIONS = {
    "--lake": {"required": True, "help": "the lake's root folder"},
    "--run-day": {
        "type": date.fromisoformat,
        "help": "the day of the run; today by default",
    },
    "--batch-id": {"help": "the name of the run; its start time by default"},
    "--take-over": {
        **_BOOLEAN_FLAG,
        "help": "run although a killed process still holds the lake",
    },
    "--cores": {"type": int, "help": "run on this machine, with so many cores"},
    "--extracts": {"required": True, "help": "a folder of Parquet extracts"},
    "--input-path": {
        "required": True,
        "help": "a folder, a Parquet extract or a database table",
    },
    "--csv": {
        **_BOOLEAN_FLAG,
        "help": "the input is a landing folder with the day's CSV files",
    },
    "--pattern": {"default": ORDER_FILE_PATTERN, "help": "which of its files to read"},
    "--single-line": {
        **_BOOLEAN_FLAG,
        "help": "no field holds a line break, so files can be split",
    },
    "--all-days": {
        **_BOOLEAN_FLAG,
        "help": "load the input's deliveries of all days, not one day's",
    },
    "--waive": {"nargs": "*", "default": (), "help": "validation rules to switch off"},
    "--pages": {
        **_BOOLEAN_FLAG,
        "help": "the input is an extract of the API's replies",
    },
    "--json": {
        **_BOOLEAN_FLAG,
        "help": "the input is a landing folder with one reply per file",
    },
    "--order-files": {
        "help": "a landing folder of CSV files, instead of the order extract"
    },
    "--page-files": {
        "help": "a landing folder of API replies, instead of the CRM extract"
    },
    "--jdbc-url": {"help": "the database to use instead of files"},
    "--jdbc-properties": {
        "type": Path,
        "help": "a JSON file with user, password and the like",
    },
    "--column-names": {
        "type": Path,
        "help": "a JSON file with the database's own column names",
    },
    "--incremental": {
        **_BOOLEAN_FLAG,
        "help": "upsert only what is new instead of rebuilding",
    },
    "--as-of": {
        **_BOOLEAN_FLAG,
        "help": "key orders to the customer version of their day",
    },
    "--overwrite-names": {
        **_BOOLEAN_FLAG,
        "help": "also correct names in current versions",
    },
    "--expire-deleted": {
        **_BOOLEAN_FLAG,
        "help": "also close customers whom Silver lacks",
    },
    "--order-days": {**_BOOLEAN_FLAG, "help": "also add the days of Silver orders"},
    "--ingestion-date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the day to undo",
    },
    "--history": {
        "help": "the extract of stored orders with which the lake was started"
    },
    "--landing": {
        "help": "the folder in which files arrive; one in the lake by default"
    },
    "--interval": {
        "help": "keep running, with batches this far apart, e.g. '5 minutes'"
    },
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "the most in a batch",
    },
    "feed": {"choices": ("orders", "customers", "events")},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "names": {"nargs": "*", "help": "the marts to publish; all by default"},
    "--versions-kept": {
        "type": int,
        "default": 2,
        "help": "how many versions count as in use",
    },
}
_COMMON_OPTIONS = ("--lake", "--run-day", "--batch-id", "--take-over", "--cores")
_DATABASE_OPTIONS = ("--jdbc-url", "--jdbc-properties", "--column-names")
_LANDING_OPTIONS = ("--order-files", "--page-files", "--single-line")
_HISTORY_OPTIONS = ("--overwrite-names", "--expire-deleted")

_STREAMS = {
    "orders": (feeds.ORDERS_FEED, live_orders.DOWNSTREAM_TASKS),
    "customers": (feeds.CUSTOMERS_FEED, [live_customers.update_customer_history]),
    "events": (feeds.EVENTS_FEED, [live_site.publish_site_activity]),
}

Job = Callable[[Lake, Batch, Namespace], Report]

_parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
_commands = _parser.add_subparsers(required=True, metavar="job")


def _command(*options: str, holds_lake: bool = True) -> Callable[[Job], Job]:
    """Register a function as a subcommand named after it, with the given and common options."""

    def register(job: Job) -> Job:
        parser = _commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        for option in (*_COMMON_OPTIONS, *options):
            parser.add_argument(option, **_OPTIONS[option])
        parser.set_defaults(job=job, holds_lake=holds_lake)
        return job

    return register


@_command(
    "--extracts",
    *_LANDING_OPTIONS,
    "--incremental",
    "--as-of",
    *_HISTORY_OPTIONS,
    *_DATABASE_OPTIONS,
    holds_lake=False,
)
def nightly(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Run the nightly pipeline, or resume an interrupted run."""
    options = RunOptions(
        _get_warehouse(lake, args),
        args.incremental,
        args.as_of,
        _build_history_policy(args),
        args.take_over,
    )
    landing_args = args.order_files, args.page_files, args.single_line
    sources = Sources.from_extracts(lake.spark, args.extracts, *landing_args)
    return run_nightly_pipeline(
        lake.spark, lake.root, sources, batch.day, batch.id, options
    )


@_command("--extracts")
def adopt(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Bootstrap a lake from a previous system's dimensions and order history."""
    if lake.silver_orders.exists():
        raise FileExistsError(
            f"{lake.root} is in use and has handed out keys of its own"
        )
    dimensions = extracts(
        lake.spark, args.extracts, "prior_dim_customer", "prior_dim_product"
    )
    history_df = extract(lake.spark, args.extracts, "order_history")
    return {**import_history(lake, history_df), **import_dimensions(lake, *dimensions)}


@_command(
    "--input-path", "--csv", "--pattern", "--single-line", "--all-days", "--waive"
)
def ingest_orders(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Validate order records and load them into Bronze."""
    if args.csv:
        delivered_at = None if args.all_days else batch.started_at
        records = read_order_files(
            lake.spark, args.input_path, delivered_at, args.pattern, args.single_line
        )
        return load_orders(lake, records, args.waive)
    execution_date = None if args.all_days else batch.day
    return load_order_extract(lake, args.input_path, execution_date, args.waive)


@_command("--input-path", "--pages", "--json")
def ingest_customers(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Load CRM records into Bronze."""
    if args.json:
        return load_customer_pages(
            lake, read_page_files(lake.spark, args.input_path), batch
        )
    if args.pages:
        pages_df = read_extract(lake.spark, args.input_path, "crm_pages")
        return load_customer_pages(lake, pages_df, batch)
    return load_customers(
        lake, read_extract(lake.spark, args.input_path, "crm_customers"), batch
    )


@_command("--input-path", *_DATABASE_OPTIONS)
def ingest_products(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Overwrite Bronze products with the catalog."""
    column_mapping = _read_json_file(args.column_names).get("product_catalog")
    catalog_df = read_catalog(
        lake.spark, args.input_path, _get_database(lake, args), column_mapping
    )
    return load_products(lake, catalog_df, batch)


@_command()
def bronze_gate(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Fail unless Bronze orders pass the data quality gate for Silver."""
    return enforce_order_gate(lake.bronze_orders.read())


@_command("--incremental")
def silver_orders(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Transform Bronze orders into Silver."""
    return _run_refinery(build_silver_orders_job(lake), batch, args)


@_command()
def silver_orders_for_day(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Reprocess only the run day's deliveries into a separate table."""
    return {"table": reprocess_day(lake, batch.day, batch.id).path}


@_command("--incremental")
def silver_customers(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Transform Bronze customers into Silver."""
    return _run_refinery(build_silver_customers_job(lake), batch, args)


@_command()
def silver_products(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Transform Bronze products into Silver."""
    return rebuild_products(lake, batch.id)


@_command("--input-path")
def backfill(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Combine orders from the sales fact with an extract from the legacy shop system."""
    legacy_df = read_extract(lake.spark, args.input_path, "legacy_orders")
    return backfill_orders(lake, lake.fact_sales.read(), legacy_df)


@_command(*_HISTORY_OPTIONS)
def dim_customer(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Merge Silver customers into the customer dimension."""
    return update_dim_customer(
        lake, lake.silver_customers.read(), batch.day, _build_history_policy(args)
    )


@_command()
def dim_customer_repair(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Repair overlaps, gaps, version numbers and current flags in the customer dimension."""
    if lake.silver_customers.exists():
        return repair_dim_customer(lake, lake.silver_customers.read())
    # Until CRM data is loaded, no expired customer can be confirmed to still exist in the source.
    return repair_dim_customer(lake, empty_extract(lake.spark, "crm_customers"))


@_command()
def dim_customer_replay(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Rebuild customer history from Bronze into a table separate from the live dimension."""
    return replay_dimension(lake, lake.bronze_customers.read())


@_command("--input-path")
def dim_product(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Merge Silver products into the product dimension; the input is the category hierarchy."""
    categories_df = read_extract(lake.spark, args.input_path, "product_categories")
    return update_dim_product(lake, lake.silver_products.read(), categories_df)


@_command("--order-days")
def dim_date(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Populate the date dimension."""
    metrics = build_dim_date(lake)
    if args.order_days:
        metrics["inserted"] += add_missing_order_dates(lake, lake.silver_orders.read())[
            "inserted"
        ]
    return metrics


@_command("--incremental", "--as-of")
def fact_sales(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Build the sales fact table from Silver orders."""
    build = catch_up_fact_sales if args.incremental else rebuild_fact_sales
    return build(lake, batch.id, as_of=args.as_of)


@_command()
def rekey(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Update surrogate keys in fact rows for late-arriving customers and products."""
    return rekey_facts(lake, lake.dim_customer.read(), lake.dim_product.read())[1]


@_command()
def replay_rejects(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Reprocess orders rejected only for a non-standard price or date format."""
    return replay_rejected(lake, build_format_repairs(), batch.id)[1]


@_command("--ingestion-date", "--history", "--as-of")
def rollback(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Roll back one day's order deliveries and restore the records they replaced."""
    if args.history:
        history_df = read_extract(lake.spark, args.history, "order_history")
    elif lake.fact_sales.snapshot().notes.get("has_history"):
        raise ValueError(
            "the sales hold imported orders, which only --history can restore"
        )
    else:
        history_df = empty_extract(lake.spark, "order_history")
    return roll_back_delivery(lake, args.ingestion_date, history_df, as_of=args.as_of)[
        1
    ]


@_command("--input-path")
def inventory(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Load an extract of stock counts into the weekly inventory fact table."""
    stock_counts_df = read_extract(lake.spark, args.input_path, "stock_counts")
    return load_inventory(lake, stock_counts_df, lake.dim_product.read(), batch)


@_command("--incremental", *_DATABASE_OPTIONS)
def export(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Load Gold into the warehouse and refresh its daily summary."""
    warehouse = _get_warehouse(lake, args)
    metrics = export_gold(lake, warehouse, batch.id, incremental=args.incremental)
    return {**metrics, **refresh_stale_daily_sales(lake, warehouse)}


@_command("names", holds_lake=False)
def marts(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Publish reports, checks and model scores from the lake's star schema."""
    return publish_marts(lake, batch.day, args.names)


@_command("--versions-kept", holds_lake=False)
def tables(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """List each table's current and obsolete Parquet folders."""
    published = list_published_tables(lake)
    return {
        table.name: {
            "current": table.snapshot().paths(),
            "superseded": find_obsolete_paths(table, args.versions_kept, published),
        }
        for table in published
    }


@_command()
def compact_tables(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Compact the small files written by a stream. Stop the stream first."""
    live_customers.compact_customer_history(lake)
    return {
        table.name: row_count
        for table in lake.standard_tables()
        if (row_count := compact(table))
    }


@_command("feed", "--landing", "--interval", "--files-per-batch", holds_lake=False)
def stream(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Load a feed continuously and keep its live tables up to date."""
    trigger_options = {
        "interval": args.interval,
        "files_per_batch": args.files_per_batch,
    }
    streaming_query = start_stream(
        lake, *_STREAMS[args.feed], landing=args.landing, **trigger_options
    )
    streaming_query.awaitTermination()
    return {
        "last_batch": streaming_query.lastProgress
        and streaming_query.lastProgress["batchId"]
    }


@_command("name", "--extracts", holds_lake=False)
def query(lake: Lake, batch: Batch, args: Namespace) -> Report:
    """Run a query on a folder of extracts and write the output to the lake's results folder."""
    result_df = all_queries()[args.name](lake.spark, args.extracts)
    table = lake.table(f"results/{args.name}")
    return {"rows": table.replace(result_df), "folders": table.snapshot().paths()}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    args = _parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    spark = build_session(
        settings=local_mode_settings(args.cores) if args.cores else None
    )
    lake = Lake(spark, args.lake)
    batch = Batch.nightly(args.run_day or datetime.now(UTC).date(), args.batch_id)
    lock = exclusive_run(lake, batch.id, take_over=args.take_over)
    with lock if args.holds_lake else nullcontext():
        print(json.dumps(args.job(lake, batch, args)))


def _run_refinery(job: Refinery, batch: Batch, args: Namespace) -> Report:
    return job.catch_up(batch.id) if args.incremental else job.rebuild(batch.id)


def _build_history_policy(args: Namespace) -> HistoryPolicy:
    return HistoryPolicy(
        overwrite_names=args.overwrite_names, expire_deleted=args.expire_deleted
    )


def _read_json_file(path: Path | None) -> dict:
    return json.loads(path.read_text()) if path else {}


def _get_database(lake: Lake, args: Namespace) -> Database | None:
    properties = _read_json_file(args.jdbc_properties)
    return Database(lake.spark, args.jdbc_url, properties) if args.jdbc_url else None


def _get_warehouse(lake: Lake, args: Namespace) -> Warehouse:
    if database := _get_database(lake, args):
        return JdbcWarehouse(database, column_names=_read_json_file(args.column_names))
    return FolderWarehouse(lake)
