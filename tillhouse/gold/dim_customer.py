"""Customer dimension with SCD Type 2 history.

A version is valid from ``effective_date`` (inclusive) to ``expiry_date`` (exclusive). Stored
histories may be corrupt, so this module does not assume exactly one current row per customer.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.functions.hashing import fingerprint
from tillhouse.gold.keys import get_max_key
from tillhouse.operators.best import greatest_per_key
from tillhouse.operators.changes import compare_states, differing_columns, label_counts
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import number_rows
from tillhouse.session import run_concurrently
from tillhouse.silver.customers import full_name
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize_with_metrics

# Columns that trigger a new version when they change, and the expiry date for open versions.
TRACKED_COLUMNS = ("email", "segment", "city", "country")
OPEN_END_DATE = date(2099, 12, 31)

ATTRIBUTE_COLUMNS = (
    "first_name",
    "last_name",
    "full_name",
    "email",
    "segment",
    "city",
    "country",
    "full_address",
    "registration_date",
)
VALIDITY_COLUMNS = ("effective_date", "expiry_date", "is_current", "version")
COLUMNS = ("customer_key", "customer_id", *ATTRIBUTE_COLUMNS, *VALIDITY_COLUMNS)


@dataclass(frozen=True)
class HistoryPolicy:
    """Options that control how customer changes are applied to the dimension."""

    open_versions: bool = True
    overwrite_names: bool = False
    expire_deleted: bool = False
    tracked: Sequence[str] = TRACKED_COLUMNS


def get_current_versions(dimension: DataFrame) -> DataFrame:
    """Return each customer's current row, taking the highest surrogate key if there are several."""
    return greatest_per_key(
        dimension.where("is_current"), ["customer_id"], ["customer_key"]
    )


def detect_changes(
    dimension: DataFrame,
    customers: DataFrame,
    tracked_cols: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Preview a merge by classifying each customer as new, changed, unchanged or absent."""
    diff = compare_states(
        get_current_versions(dimension).select(
            "customer_id", "customer_key", *tracked_cols
        ),
        customers.select("customer_id", *tracked_cols),
        "customer_id",
        tracked_cols,
        only_new="new",
        only_old="absent",
    )
    current_key = F.col("old.customer_key").alias("current_key")
    return diff.select("customer_id", "change_type", "changed_columns", current_key)


def build_initial_versions(customers: DataFrame, run_day: date) -> DataFrame:
    """Build one open version per customer, assigning surrogate keys from 1 in ID order."""
    attributes = customers.select("customer_id", *ATTRIBUTE_COLUMNS)
    return _open_versions(
        number_rows(attributes, ["customer_id"], "customer_key"), run_day, F.lit(1)
    )


def merge_versions(
    dimension: DataFrame,
    customers: DataFrame,
    run_day: date,
    tracked_cols: Sequence[str] = TRACKED_COLUMNS,
) -> tuple[DataFrame, dict[str, int]]:
    """Insert versions for new and changed customers and expire the superseded rows (SCD Type 2).

    Returns the dimension and the counts of new, changed and unchanged customers. Surrogate keys
    continue from the existing maximum: new customers first, then changed ones, each in ID order.
    """
    (changes, counts), max_key = run_concurrently(
        dimension.sparkSession,
        lambda: materialize_with_metrics(
            _classify_changes(dimension, customers, tracked_cols),
            keep=F.col("change_type") != "unchanged",
            **label_counts("change_type", ["new", "changed", "unchanged"]),
        ),
        lambda: get_max_key(dimension, "customer_key"),
    )
    changes = changes.withColumn("supersedes", F.col("change_type") == "changed")
    keyed = number_rows(
        changes, ["supersedes", "customer_id"], "customer_key", after=max_key
    )
    new_versions = _open_versions(keyed, run_day, F.zeroifnull("last_version") + 1)

    changed_ids = keyed.where("supersedes").select("customer_id", "supersedes")
    flagged = lookup(dimension, {"customer_id": changed_ids}, ["customer_key"])
    existing = _expire_versions(
        flagged, F.col("is_current") & F.col("supersedes").isNotNull(), run_day
    )
    return existing.select(*COLUMNS).unionByName(new_versions), counts


def overwrite_names(dimension: DataFrame, customers: DataFrame) -> DataFrame:
    """Overwrite names on current rows (SCD Type 1) and flag the changed rows as ``renamed``.

    A null name in the CRM means it was not provided, so the existing value is preserved.
    """
    name_cols = ("first_name", "last_name")
    latest = customers.select("customer_id", F.struct(*name_cols).alias("_latest"))
    source_names = F.when(F.col("is_current"), F.col("_latest"))
    name_updates = {name: F.coalesce(source_names[name], name) for name in name_cols}
    is_renamed = ~F.array(*name_updates.values()).eqNullSafe(F.array(*name_cols))
    new_full_name = F.when(F.col("renamed"), full_name()).otherwise(F.col("full_name"))
    return (
        lookup(dimension, {"customer_id": latest}, ["customer_key"])
        .withColumns({**name_updates, "renamed": is_renamed})
        .withColumn("full_name", new_full_name)
        .select(*dimension.columns, "renamed")
    )


def expire_deleted(
    dimension: DataFrame, customers: DataFrame, run_day: date
) -> DataFrame:
    """Expire current rows of customers missing from the CRM and flag them as ``expired_now``."""
    crm_ids = customers.select("customer_id", F.lit(True).alias("_in_crm"))
    flagged = lookup(dimension, {"customer_id": crm_ids}, ["customer_key"]).withColumn(
        "expired_now", F.col("is_current") & F.col("_in_crm").isNull()
    )
    return _expire_versions(flagged, F.col("expired_now"), run_day).select(
        *dimension.columns, "expired_now"
    )


def update_dim_customer(
    lake: Lake,
    customers: DataFrame,
    run_day: date,
    policy: HistoryPolicy = HistoryPolicy(),
) -> Report:
    """Update the dimension table from Silver customers, creating it if it does not exist.

    The ``renamed`` and ``expired_now`` flags record how the latest run changed a row. The job is
    idempotent for the same input, and a merge-only rerun on the same day skips the write if there
    are no changes.
    """
    table = lake.dim_customer
    snapshot = table.snapshot()
    change_counts: dict[str, int] = {}
    if not snapshot.version:
        dimension = build_initial_versions(customers, run_day)
    else:
        dimension = snapshot.read().select(*COLUMNS)
        if policy.open_versions:
            dimension, change_counts = merge_versions(
                dimension, customers, run_day, policy.tracked
            )
        if policy.overwrite_names:
            dimension = overwrite_names(dimension, customers)
        if policy.expire_deleted:
            dimension = expire_deleted(dimension, customers, run_day)

    missing_flags = [
        flag for flag in ("renamed", "expired_now") if flag not in dimension.columns
    ]
    audit_cols = {
        "_tracking_hash": fingerprint(policy.tracked),
        "_updated_at": F.current_timestamp(),
    }
    count_exprs = (
        F.count_if("is_current").alias("current_rows"),
        F.count_if(~F.col("is_current")).alias("historical_rows"),
        F.count_if("renamed").alias("renamed_rows"),
    )
    metadata = {"run": f"{run_day} {policy}", "run_version": snapshot.version}
    is_merge_only = change_counts and not (
        policy.overwrite_names or policy.expire_deleted
    )
    is_rerun = is_merge_only and metadata.items() <= snapshot.notes.items()
    if is_rerun and not change_counts["new"] and not change_counts["changed"]:
        metrics = (
            snapshot.read()
            .agg(F.count("*").alias("total_rows"), *count_exprs)
            .first()
            .asDict()
        )
        return report(table.name, **metrics, closed_customers=0, **change_counts)

    observation = Observation()
    output = dimension.withColumns(
        {**dict.fromkeys(missing_flags, F.lit(False)), **audit_cols}
    )
    metadata["run_version"] += 1
    row_count = table.publish(
        output.observe(observation, *count_exprs),
        keep=snapshot.only(()),
        notes=metadata,
    )
    expired_count = 0
    if policy.expire_deleted:
        expired_count = (
            table.read().where("expired_now").select("customer_id").distinct().count()
        )
    return report(
        table.name,
        total_rows=row_count,
        **observation.get,
        closed_customers=expired_count,
        **change_counts,
    )


def _classify_changes(
    dimension: DataFrame, customers: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return Silver customers with ``change_type`` and their ``last_version`` in the dimension."""
    current = F.when(F.col("is_current"), F.struct("customer_key", *tracked_cols))
    existing = dimension.groupBy("customer_id").agg(
        F.max(current).alias("stored"), F.max("version").alias("last_version")
    )
    change_type = (
        F.when(F.col("stored").isNull(), "new")
        .when(differing_columns("stored", "latest", tracked_cols) != "", "changed")
        .otherwise("unchanged")
    )
    joined = customers.join(existing, "customer_id", "left").withColumn(
        "latest", F.struct(*tracked_cols)
    )
    return joined.select(
        "customer_id",
        *ATTRIBUTE_COLUMNS,
        "last_version",
        change_type.alias("change_type"),
    )


def _open_versions(customers: DataFrame, run_day: date, version: Column) -> DataFrame:
    validity = (F.lit(run_day), F.lit(OPEN_END_DATE), F.lit(True), version)
    return customers.withColumns(dict(zip(VALIDITY_COLUMNS, validity))).select(*COLUMNS)


def _expire_versions(
    dimension: DataFrame, should_expire: Column, run_day: date
) -> DataFrame:
    return dimension.withColumns(
        {
            "expiry_date": F.when(should_expire, run_day).otherwise(
                F.col("expiry_date")
            ),
            "is_current": F.col("is_current") & ~should_expire,
        }
    )
