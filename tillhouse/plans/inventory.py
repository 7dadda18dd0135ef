"""Load depot stock count exports into a weekly inventory fact table valued at cost."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.batch import Batch, Report, report
from tillhouse.bronze.landing import Deliveries, audit_columns
from tillhouse.gold.keys import UNKNOWN_KEY
from tillhouse.operators.best import greatest_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import number_rows
from tillhouse.session import run_concurrently
from tillhouse.silver.refinery import Refinery
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize_with_metrics

SOURCE_SYSTEM = "inventory_exports"
FIELDS = ("product_id", "depot", "counted_at", "on_hand")

_STOCK_KEY = ("product_id", "depot")
_COUNT_KEY = (*_STOCK_KEY, "counted_at")


def load_inventory(
    lake: Lake, counts: DataFrame, dim_product: DataFrame, batch: Batch
) -> Report:
    """Load counts into Bronze and Silver, then rebuild the fact table. Retries are idempotent."""
    records = counts.select(*FIELDS, F.lit(batch.started_at).alias("_ingested_at"))
    deliveries = Deliveries(records, "_ingested_at")
    loaded, rejected = run_concurrently(
        lake.spark,
        lambda: deliveries.land(lake.bronze_stock, complete_counts),
        lambda: deliveries.quarantine(lake.rejected_stock, incomplete_counts),
    )
    silver_job = Refinery(
        lake.bronze_stock, lake.silver_stock, clean_counts, _COUNT_KEY, ["caution"]
    )
    silver_job.catch_up(batch.id)
    written = lake.fact_inventory.replace(
        build_weekly_stock(lake.silver_stock.read(), dim_product)
    )
    return report(
        "inventory", rows_loaded=loaded, rows_rejected=rejected, fact_rows=written
    )


def complete_counts(records: DataFrame) -> DataFrame:
    """Return Bronze rows for the counts that have all required fields."""
    return _add_audit_columns(records.dropna(subset=FIELDS))


def incomplete_counts(records: DataFrame) -> DataFrame:
    """Return dead-letter rows for incomplete counts, with the first missing field as the reason."""
    reason = F.coalesce(
        *(F.when(F.col(name).isNull(), f"missing_{name}") for name in FIELDS)
    )
    return _add_audit_columns(
        records.withColumn("_reject_reason", reason).where(reason.isNotNull())
    )


def clean_counts(bronze: DataFrame) -> DataFrame:
    """Deduplicate counts by product, depot and time, keeping the lowest quantity."""
    counts = bronze.withColumns(
        {
            "product_id": F.trim("product_id"),
            "caution": -F.col("on_hand").cast("bigint"),
            "week_start": _week_start("counted_at"),
        }
    )
    deduplicated = greatest_per_key(counts, _COUNT_KEY, ["caution"])
    return deduplicated.select(*FIELDS, "caution", "week_start")


def build_weekly_stock(counts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Build stock per product and depot, from its first count on, for every week with any count.

    Weeks with no count for that product and depot are forward-filled. Counts are first reduced to
    one per week, so the window size is bounded by the number of weeks.
    """
    weeks = number_rows(counts.select("week_start").distinct(), ["week_start"], "week")
    weeks, metrics = materialize_with_metrics(weeks, last=F.count("*"))
    latest = greatest_per_key(counts, [*_STOCK_KEY, "week_start"], ["counted_at"])
    latest = lookup(latest, {"week_start": weeks}, _STOCK_KEY).withColumnRenamed(
        "week", "counted_in"
    )

    window = Window.partitionBy(*_STOCK_KEY).orderBy("counted_in")
    end_week = F.lead("counted_in", default=metrics["last"] + 1).over(window) - 1
    stock = latest.select(*FIELDS, "counted_in", end_week.alias("until"))
    stock = stock.withColumn("week", F.explode(F.sequence("counted_in", "until")))
    costs = dim_product.select("product_id", "product_key", "cost_price")
    return lookup(
        stock, {"week": weeks, "product_id": costs}, ["depot", "week"]
    ).select(
        "week_start",
        *_STOCK_KEY,
        F.coalesce("product_key", F.lit(UNKNOWN_KEY)).alias("product_key"),
        "counted_at",
        "on_hand",
        (F.col("week") > F.col("counted_in")).alias("carried_forward"),
        (F.col("on_hand") * F.col("cost_price"))
        .cast("decimal(21,2)")
        .alias("stock_value"),
    )


def _week_start(timestamp_col: str) -> Column:
    return F.trunc(F.to_date(timestamp_col), "week")


def _add_audit_columns(records: DataFrame) -> DataFrame:
    return records.withColumns(audit_columns(F.col("_ingested_at"), SOURCE_SYSTEM))
