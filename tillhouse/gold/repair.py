"""Repair overlaps and gaps in customer SCD Type 2 history caused by failed or repeated runs."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.gold.dim_customer import OPEN_END_DATE
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import (
    RunningAggregate,
    count_preceding_rows,
    with_running,
)
from tillhouse.quality.star import find_history_violations
from tillhouse.storage.lake import Lake

_VERSION_SORT_COLUMNS = ("effective_date", "expiry_date", "version", "customer_key")


def repair_version_history(dimension: DataFrame, crm: DataFrame) -> DataFrame:
    """Repair each customer's version history and flag the modified rows as ``repaired``.

    Versions are renumbered in date order, and overlaps are truncated at the next version's start.
    A gap is closed only if the stored version numbers show a missing version; otherwise it marks a
    period when the customer was absent. Only the last version can be current. It is marked current
    if any version was, or if the ``customer_id`` is still in ``crm``; an expired customer missing
    from ``crm`` is treated as deleted. No rows are added or removed, and keys, attributes and
    effective dates are unchanged, so fact rows still reference the same versions.
    """
    crm_ids = crm.select("customer_id").distinct().withColumn("in_crm", F.lit(True))
    windowed = with_running(
        lookup(dimension, {"customer_id": crm_ids}, ["customer_key"]),
        ["customer_id"],
        _VERSION_SORT_COLUMNS,
        sized_like=dimension,
        earlier=count_preceding_rows(),
        was_current=RunningAggregate(F.max, F.col("is_current")),
        following=RunningAggregate(
            F.min, F.struct(*_VERSION_SORT_COLUMNS), successors=True
        ),
    )
    next_start = F.col("following.effective_date")
    is_current = next_start.isNull() & F.greatest("is_current", "was_current", "in_crm")
    expiry_date = (
        F.when(is_current, OPEN_END_DATE)
        .when(
            F.col("following.version") > F.col("version").cast("bigint") + 1, next_start
        )
        .otherwise(F.least(next_start, F.greatest("expiry_date", "effective_date")))
    )
    validity = {
        "expiry_date": expiry_date,
        "is_current": is_current,
        "version": (F.zeroifnull("earlier") + 1).cast("int"),
    }
    is_repaired = F.greatest(
        *(value != F.col(name) for name, value in validity.items())
    )
    repaired = windowed.withColumns({**validity, "repaired": is_repaired})
    return repaired.select(*dimension.drop("repaired").columns, "repaired")


def repair_dim_customer(lake: Lake, crm: DataFrame) -> Report:
    """Overwrite the customer dimension with its repaired history. The repair is idempotent.

    ``unmended`` counts customers by remaining audit violation. These are customers who were deleted
    or temporarily absent, or who have two versions with the same effective date.
    """
    table = lake.dim_customer
    snapshot = table.snapshot()
    observation = Observation()
    repaired = repair_version_history(snapshot.read(), crm).observe(
        observation, F.count_if("repaired").alias("repaired_rows")
    )
    row_count = table.publish(repaired, keep=snapshot.only(()))
    violation_counts = dict(
        find_history_violations(table.read()).groupBy("violation").count().collect()
    )
    return report(
        table.name, total_rows=row_count, **observation.get, unmended=violation_counts
    )
