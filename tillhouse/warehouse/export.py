"""Load Gold into the warehouse, quarantining sales that would violate its constraints."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.functions.dates import date_key_month_columns
from tillhouse.functions.text import UNKNOWN
from tillhouse.gold.dim_customer import OPEN_END_DATE
from tillhouse.gold.dim_date import CALENDAR_START_DATE
from tillhouse.gold.keys import UNKNOWN_KEY, with_key_checks, with_unknown_member
from tillhouse.gold.star import StarSchema
from tillhouse.operators.constraints import require_key, require_unique
from tillhouse.operators.lookup import lookup
from tillhouse.operators.placement import repartition_for_write
from tillhouse.operators.skew import is_broadcastable
from tillhouse.session import run_concurrently
from tillhouse.storage.files import Journal
from tillhouse.storage.lake import Lake
from tillhouse.storage.progress import get_pending_changes
from tillhouse.storage.scratch import materialize_with_metrics
from tillhouse.warehouse.layout import (
    DAILY_SALES,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    Layout,
)
from tillhouse.warehouse.targets import AMOUNT_COLUMNS, DateKeys, Warehouse

# Dimension rows referenced by guest orders and unmatched IDs. Their other columns are null.
UNKNOWN_MEMBERS = {
    DIM_CUSTOMER.name: {
        "customer_id": UNKNOWN,
        "segment": UNKNOWN,
        "effective_date": CALENDAR_START_DATE,
        "expiry_date": OPEN_END_DATE,
        "is_current": True,
        "version": 1,
    },
    DIM_PRODUCT.name: {"product_id": UNKNOWN, "product_name": UNKNOWN},
}

_SALES_COLUMNS = (
    "order_id",
    *FACT_SALES.foreign_keys,
    "quantity",
    "unit_price",
    *AMOUNT_COLUMNS,
)
_TIMESTAMP_COLUMNS = ("created_at", "updated_at")


def export_dimension(warehouse: Warehouse, layout: Layout, dimension: DataFrame) -> int:
    """Upsert new and changed dimension rows, including the unknown member, and return the count.

    To preserve every key, overlong strings are truncated and their rows flagged with ``was_cut``.
    If truncation makes unique IDs collide, the error names them. Updated rows keep ``created_at``.
    """
    require_key(dimension, layout.key, layout.name, layout.required)
    if unknown_member := UNKNOWN_MEMBERS.get(layout.name):
        dimension = with_unknown_member(dimension, layout.key, **unknown_member)
    audit_columns = {
        "was_cut": layout.too_long(),
        **dict.fromkeys(_TIMESTAMP_COLUMNS, F.current_timestamp()),
    }
    df = layout.conform(dimension.withColumns(audit_columns))
    for column in layout.unique:
        require_unique(df, column, layout.name)
    if warehouse.has(layout):
        df = _get_changed_rows(df, warehouse.read(layout), layout.key)
    return warehouse.load(layout, df)


def validate_sales(star: StarSchema) -> DataFrame:
    """Return each sale with its first constraint violation in ``refusal``, or null if valid."""
    date_lookup = {
        "date_key": star.dim_date.select("date_key", F.lit(True).alias("day_known"))
    }
    checked_df = with_key_checks(
        star.facts.select(*_SALES_COLUMNS), star.dim_customer, star.dim_product
    )
    has_overflow = F.greatest(
        *(FACT_SALES.fitted(name).isNull() for name in AMOUNT_COLUMNS)
    )
    rejection_reason = (
        F.when(F.col("day_known").isNull(), "unknown_day")
        .when(
            ~F.col("customer_known") & (F.col("customer_key") != UNKNOWN_KEY),
            "lost_customer",
        )
        .when(
            ~F.col("product_known") & (F.col("product_key") != UNKNOWN_KEY),
            "lost_product",
        )
        .when(F.length("order_id") > FACT_SALES.widths["order_id"], "order_id_too_long")
        .when(has_overflow, "amount_too_large")
    )
    return lookup(checked_df, date_lookup, ["order_id"]).select(
        *_SALES_COLUMNS, rejection_reason.alias("refusal")
    )


def export_star_schema(
    lake: Lake,
    warehouse: Warehouse,
    star: StarSchema,
    batch_id: str,
    date_keys: DateKeys = None,
    metadata: Mapping[str, Any] | None = None,
) -> Report:
    """Load the dimensions, then the fact table. Rejected sales stay in the lake with their reason.

    ``star.facts`` must hold all sales, or all sales for ``date_keys``. They are validated once.
    """
    dimension_exports = {
        DIM_DATE.name: partial(export_dimension, warehouse, DIM_DATE, star.dim_date),
        DIM_CUSTOMER.name: partial(
            export_dimension, warehouse, DIM_CUSTOMER, star.dim_customer
        ),
        DIM_PRODUCT.name: partial(
            export_dimension, warehouse, DIM_PRODUCT, star.dim_product
        ),
    }

    def find_rejected_sales() -> tuple[DataFrame, Report]:
        rejected_df = validate_sales(star).dropna(subset=["refusal"])
        return materialize_with_metrics(rejected_df, sales_refused=F.count("*"))

    (rejected_df, rejection_metrics), *row_counts = run_concurrently(
        lake.spark, find_rejected_sales, *dimension_exports.values()
    )
    rejected_ids_df = rejected_df.select("order_id")
    valid_df = star.facts.join(rejected_ids_df, "order_id", "left_anti")
    unshuffled_df = star.facts if is_broadcastable(rejected_ids_df) else None
    generated_columns = {
        "sale_key": F.monotonically_increasing_id() + (warehouse.last_sale_key() + 1),
        "created_at": F.current_timestamp(),
        "batch_id": F.lit(batch_id),
    }
    sales_df = repartition_for_write(
        valid_df, F.col("date_key"), unshuffled_df
    ).withColumns(generated_columns)
    exported_count = warehouse.load(FACT_SALES, FACT_SALES.conform(sales_df), date_keys)

    if date_keys is not None:
        other_dates_df = lake.refused_sales.read().where(
            ~F.col("date_key").isin([*date_keys])
        )
        rejected_df = rejected_df.unionByName(
            other_dates_df.select(*rejected_df.columns)
        )
    # Publish rejected sales last, since this commit also records the warehouse's export progress.
    progress = {
        "warehouse": None,
        **(metadata or {}),
        "days": None if date_keys is None else sorted(date_keys),
    }
    lake.refused_sales.replace(rejected_df, progress)
    metrics = dict(
        zip(dimension_exports, row_counts),
        sales_exported=exported_count,
        **rejection_metrics,
    )
    return report("warehouse export", **metrics)


def export_gold(
    lake: Lake, warehouse: Warehouse, batch_id: str, *, incremental: bool = False
) -> Report:
    """Export the lake's star schema to the warehouse.

    An incremental export loads only the days with changed facts or with rejected sales that are now
    valid. It falls back to a full export if the previous one targeted a different warehouse.
    """
    pending = get_pending_changes(lake.fact_sales, lake.refused_sales)
    star = StarSchema.published_in(lake)
    last_export = lake.refused_sales.snapshot()
    date_keys = None
    if incremental and last_export.notes.get("warehouse") == warehouse.identity:
        revalidated_df = validate_sales(star._replace(facts=last_export.read()))
        resolved_df = revalidated_df.where(F.col("refusal").isNull()).withColumns(
            date_key_month_columns()
        )
        partitions = pending.changed_partitions() | lake.fact_sales.partitions_of(
            resolved_df
        )
        star = star._replace(facts=pending.source.only(partitions).read())
        date_keys = {int(partition[-1]) for partition in partitions}
    metadata = {**pending.notes, "warehouse": warehouse.identity}
    return export_star_schema(lake, warehouse, star, batch_id, date_keys, metadata)


def refresh_stale_daily_sales(lake: Lake, warehouse: Warehouse) -> Report:
    """Recompute the daily summary for the days exported since its last refresh.

    Aggregates the warehouse's own sales, rounded to cents, so that dashboards reconcile with them.
    """
    refresh_log = Journal(lake.spark, lake.path("_summaries"))
    last_refresh_id = refresh_log.last_number()
    last_refresh = refresh_log.read(last_refresh_id) if last_refresh_id else {}
    export_version = lake.refused_sales.snapshot().version
    date_keys = None
    if last_refresh.get("warehouse") == warehouse.identity and warehouse.has(
        DAILY_SALES
    ):
        new_versions = range(last_refresh["exports"] + 1, export_version + 1)
        exported_dates = [
            lake.refused_sales.snapshot(version).notes["days"]
            for version in new_versions
        ]
        date_keys = None if None in exported_dates else set().union(*exported_dates)
    warehouse.sum_sales(date_keys)
    refresh_log.write(
        last_refresh_id + 1,
        {"warehouse": warehouse.identity, "exports": export_version},
    )
    return report(DAILY_SALES.name, days="all" if date_keys is None else len(date_keys))


def _get_changed_rows(
    source_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Return new and changed source rows, preserving ``created_at`` for rows already in the target."""
    values = F.struct(
        *(name for name in target_df.columns if name not in _TIMESTAMP_COLUMNS)
    )
    existing_df = target_df.select(
        key, values.alias("_values"), F.struct("*").alias("_stored")
    )
    changed_df = source_df.join(existing_df, key, "left").where(
        ~values.eqNullSafe(F.col("_values"))
    )
    if "created_at" in target_df.columns:
        changed_df = changed_df.withColumn(
            "created_at", F.coalesce("_stored.created_at", "created_at")
        )
    return changed_df.select(*source_df.columns)
