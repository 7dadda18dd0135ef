"""Data quality gates that determine whether downstream stages can run."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.operators.changes import label_counts
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.storage.scratch import materialize_with_metrics


def evaluate_order_gate(orders: DataFrame, dataset: str) -> DataFrame:
    """Return one row reporting whether ``orders`` is non-empty and has no null order IDs.

    The two counts use separate scans so that, for a valid table, each only needs the file footers.
    """
    null_id_rows = orders.where(F.col("order_id").isNull())
    flags = orders.select(F.lit(False).alias("offends")).union(
        null_id_rows.select(F.lit(True))
    )
    row_count = F.count_if(~F.col("offends"))
    null_id_count = F.count_if("offends")
    return flags.agg(
        F.lit(dataset).alias("dataset"),
        row_count.alias("row_count"),
        null_id_count.alias("null_order_ids"),
        ((row_count > 0) & (null_id_count == 0)).alias("passed"),
    )


def enforce_order_gate(orders: DataFrame, dataset: str = "bronze") -> Report:
    """Report the row count, or raise ``ConstraintViolation`` naming the rule that failed."""
    result = evaluate_order_gate(orders, dataset).first()
    if not result.row_count:
        raise ConstraintViolation(
            f"{dataset} orders break the rule not_empty: there are no rows"
        )
    if result.null_order_ids:
        raise ConstraintViolation(
            f"{dataset} orders break the rule no_null_order_ids: {result.null_order_ids} rows do"
        )
    return report(f"{dataset} gate", row_count=result.row_count)


def select_business_keys(
    order_feed: DataFrame, crm: DataFrame, catalog: DataFrame, dim_customer: DataFrame
) -> dict[str, DataFrame]:
    """Select each table's business key, normalized the same way as in downstream jobs."""
    return {
        "order_feed": order_feed.select(F.trim("order_id")),
        "crm_customers": crm.select("customer_id"),
        "product_catalog": catalog.select(F.trim("product_id")),
        "prior_dim_customer": dim_customer.where("is_current").select("customer_id"),
    }


def find_duplicate_keys(keys_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate non-null keys in each single-column DataFrame."""
    labelled_keys = [
        keys.toDF("key_value").withColumn("table_name", F.lit(table))
        for table, keys in keys_by_table.items()
    ]
    return (
        reduce(DataFrame.unionByName, labelled_keys)
        .where(F.col("key_value").isNotNull())
        .groupBy("table_name", "key_value")
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def report_check_results(
    check_name: str, violations: DataFrame, label_column: str, labels: Iterable[str]
) -> tuple[DataFrame, Report]:
    """Return the violations and a pass/fail report. Labels found in ``label_column`` fail."""
    violations, counts = materialize_with_metrics(
        violations, **label_counts(label_column, labels)
    )
    results = {label: "fail" if count else "pass" for label, count in counts.items()}
    return violations, report(check_name, **results)
