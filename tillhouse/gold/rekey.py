"""Repair fact table keys for late-arriving customer and product dimension members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.gold.fact_sales import (
    with_customer_as_of_order,
    with_dimension_keys,
    with_product_key,
)
from tillhouse.gold.keys import UNKNOWN_KEY, with_key_checks
from tillhouse.operators.upsert import update_rows
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize, materialize_with_metrics

_DIMENSIONS = ("customer", "product")


def resolve_orphan_keys(
    facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Look up unknown and orphan keys again and return only the fact rows that had them.

    The original keys are preserved as ``old_customer_key`` and ``old_product_key``.
    """
    checked = with_key_checks(facts, dim_customer, dim_product)
    unresolved = materialize(
        checked.where(~F.col("customer_known") | ~F.col("product_known"))
    )
    with_old_keys = unresolved.withColumns(
        {f"old_{d}_key": F.col(f"{d}_key") for d in _DIMENSIONS}
    )
    rekeyed = with_customer_as_of_order(
        with_product_key(with_old_keys, dim_product), dim_customer
    )
    key_exprs = {
        f"{d}_key": F.when(F.col(f"{d}_known"), F.col(f"old_{d}_key")).otherwise(
            F.col(f"{d}_key")
        )
        for d in _DIMENSIONS
    }
    return rekeyed.withColumns(key_exprs).select(
        *facts.columns, "old_customer_key", "old_product_key"
    )


def rekey_facts(
    lake: Lake, dim_customer: DataFrame, dim_product: DataFrame
) -> tuple[DataFrame, Report]:
    """Repair keys in the fact table, rewriting only the affected day partitions.

    Returns the repaired orders with their old and new keys, and the job metrics.
    """
    snapshot = lake.fact_sales.snapshot()
    resolved = materialize(
        resolve_orphan_keys(snapshot.read(), dim_customer, dim_product)
    )
    keys = F.array("customer_key", "product_key")
    is_repaired = keys != F.array("old_customer_key", "old_product_key")
    repaired = resolved.where(is_repaired)
    update_rows(snapshot, repaired.select(*snapshot.schema.names), ["order_id"])

    counts = resolved.agg(
        F.count_if(is_repaired).alias("repaired"),
        F.count_if(F.array_contains(keys, UNKNOWN_KEY)).alias("still_unknown"),
    ).first()
    changes = repaired.select(
        "order_id",
        "date_key",
        "old_customer_key",
        F.col("customer_key").alias("new_customer_key"),
        "old_product_key",
        F.col("product_key").alias("new_product_key"),
    )
    return changes, report("fact rekey", **counts.asDict())


def rekey_late_arriving_members(lake: Lake, *, as_of: bool = False) -> Report:
    """Resolve unknown keys for fact rows whose customer or product is now in its dimension.

    Assigns the same keys a rebuild would. Previously resolved keys are left unchanged even if
    their dimension row is missing; investigate those cases first, then run ``rekey_facts``.
    """
    snapshot = lake.fact_sales.snapshot()
    unresolved_filters = [
        (F.col(f"{d}_key") == UNKNOWN_KEY) & F.col(f"{d}_id").isNotNull()
        for d in _DIMENSIONS
    ]
    unresolved = snapshot.read().where(unresolved_filters[0] | unresolved_filters[1])
    unresolved = materialize(
        unresolved.withColumnsRenamed({f"{d}_key": f"old_{d}" for d in _DIMENSIONS})
    )
    rekeyed = with_dimension_keys(
        unresolved, lake.dim_customer.read(), lake.dim_product.read(), as_of=as_of
    )

    key_exprs = {
        f"{d}_key": F.coalesce(F.nullif(f"old_{d}", F.lit(UNKNOWN_KEY)), f"{d}_key")
        for d in _DIMENSIONS
    }
    is_repaired = F.array(*key_exprs) != F.array(*(f"old_{d}" for d in _DIMENSIONS))
    repaired, metrics = materialize_with_metrics(
        rekeyed.withColumns(key_exprs), keep=is_repaired, keyed=F.count_if(is_repaired)
    )
    update_rows(snapshot, repaired.select(*snapshot.schema.names), ["order_id"])
    return report("late members", **metrics)
