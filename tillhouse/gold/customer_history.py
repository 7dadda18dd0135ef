"""Build SCD Type 2 customer history from all Bronze records at once, without nightly merges."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.gold.dim_customer import COLUMNS, OPEN_END_DATE, TRACKED_COLUMNS
from tillhouse.operators.best import greatest_per_key
from tillhouse.operators.ordering import (
    RunningAggregate,
    number_rows,
    previous_row,
    count_preceding_rows,
    with_running,
)
from tillhouse.silver.customers import RECORD_ORDER, standardize_customers
from tillhouse.storage.lake import Lake


def build_versions_by_ingestion_date(bronze_df: DataFrame) -> DataFrame:
    """Build the dimension that merging after each daily load would give, including surrogate keys.

    Records are first deduplicated to one per customer per day, so the size of each window
    partition is bounded by the number of days.
    """
    window = Window.partitionBy("customer_id").orderBy("effective_date")
    ingested_df = bronze_df.withColumnRenamed("_ingestion_date", "effective_date")
    daily_df = greatest_per_key(
        ingested_df, ["customer_id", "effective_date"], RECORD_ORDER
    )
    latest_record = F.max(F.struct(*RECORD_ORDER)).over(window).alias("record")
    states_df = daily_df.select("customer_id", "effective_date", latest_record)
    states_df = standardize_customers(
        states_df.select("customer_id", "effective_date", "record.*")
    )

    tracked = F.struct(*TRACKED_COLUMNS)
    flagged_df = states_df.withColumn(
        "opens", ~tracked.eqNullSafe(F.lag(tracked).over(window))
    )
    next_effective_date = F.lead("effective_date").over(window)
    versions_df = flagged_df.where("opens").withColumns(
        {
            "expiry_date": F.coalesce(next_effective_date, F.lit(OPEN_END_DATE)),
            "is_current": next_effective_date.isNull(),
            "version": F.row_number().over(window),
        }
    )
    unkeyed_df = versions_df.select(
        *COLUMNS[1:], (F.col("version") > 1).alias("supersedes")
    )
    key_order = ["effective_date", "supersedes", "customer_id"]
    return number_rows(unkeyed_df, key_order, "customer_key").select(*COLUMNS)


def replay_dimension(lake: Lake, bronze_df: DataFrame) -> Report:
    """Rebuild the dimension from Bronze into a separate table, leaving the live one unchanged."""
    rows_written = lake.dim_customer_replay.replace(
        build_versions_by_ingestion_date(bronze_df)
    )
    return report(lake.dim_customer_replay.name, rows_written=rows_written)


def build_versions_by_event_time(bronze_df: DataFrame) -> DataFrame:
    """Build customer versions by event time (``last_updated``), regardless of ingestion time.

    Records without a valid ``last_updated`` cannot be ordered by event time and are excluded.
    """
    dated_df = bronze_df.where(F.col("last_updated").isNotNull())
    updates_df = standardize_customers(
        greatest_per_key(dated_df, ["customer_id", "last_updated"], RECORD_ORDER)
    )
    updates_df = updates_df.select(
        "customer_id",
        F.col("last_updated").alias("valid_from"),
        F.struct(*TRACKED_COLUMNS).alias("state"),
    )
    add_running_columns = partial(
        with_running, keys=["customer_id"], order=["valid_from"], sized_like=dated_df
    )
    lagged_df = add_running_columns(
        updates_df, before=previous_row(["valid_from"], "state")
    )
    changes_df = lagged_df.where(
        ~F.col("state").eqNullSafe(F.col("before.state"))
    ).drop("before")
    next_valid_from = RunningAggregate(F.min, F.col("valid_from"), successors=True)
    versions_df = add_running_columns(
        changes_df, earlier=count_preceding_rows(), valid_to=next_valid_from
    )
    return versions_df.select(
        "customer_id",
        (F.zeroifnull("earlier") + 1).cast("int").alias("version"),
        "state.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
