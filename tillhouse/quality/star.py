"""Integrity checks for the stored star schema: customer history, foreign keys and coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, month_start
from tillhouse.functions.money import net, safe_divide
from tillhouse.gold.dim_date import in_standard_calendar
from tillhouse.gold.keys import UNKNOWN_KEY, with_key_checks
from tillhouse.operators.ordering import (
    RunningAggregate,
    count_preceding_rows,
    with_running,
)


def version_counts(dim_customer: DataFrame) -> DataFrame:
    """Return row counts and max version and key per customer, plus a total row with a null ID."""
    metrics = [
        F.count("*").alias("total_rows"),
        F.count_if("is_current").alias("current_rows"),
        F.count_if(~F.col("is_current")).alias("historical_rows"),
        F.zeroifnull(F.max("version")).alias("max_version"),
        F.zeroifnull(F.max("customer_key")).alias("max_key"),
    ]
    per_customer = dim_customer.groupBy("customer_id").agg(*metrics)
    return per_customer.unionByName(
        dim_customer.agg(*metrics), allowMissingColumns=True
    )


def find_history_violations(dim_customer: DataFrame) -> DataFrame:
    """Return each customer's SCD Type 2 history violations, or no rows if there are none."""
    versions = with_running(
        dim_customer.select(
            "customer_id",
            "customer_key",
            "effective_date",
            "expiry_date",
            "is_current",
            "version",
        ),
        ["customer_id"],
        ["effective_date", "expiry_date", "customer_key"],
        earlier=count_preceding_rows(),
        covered_until=RunningAggregate(F.max, F.col("expiry_date")),
    )

    def build_check(
        name: str, is_violation: Column, precondition: Column | None = None
    ) -> Column:
        summary = F.struct(
            F.lit(name).alias("violation"),
            F.count_if(is_violation).alias("offending_rows"),
            F.min(F.when(is_violation, F.col("customer_key"))).alias("first_key"),
        )
        return summary if precondition is None else F.when(precondition, summary)

    effective_date = F.col("effective_date")
    current_count = F.count_if("is_current")
    checks = F.array(
        build_check("no_current", F.lit(True), precondition=current_count == 0),
        build_check(
            "several_current", F.col("is_current"), precondition=current_count > 1
        ),
        build_check("empty_interval", F.col("expiry_date") <= effective_date),
        build_check("overlap", effective_date < F.col("covered_until")),
        build_check("gap", effective_date > F.col("covered_until")),
        build_check(
            "version_sequence", F.col("version") != F.zeroifnull("earlier") + 1
        ),
    )
    results = versions.groupBy("customer_id").agg(checks.alias("findings"))
    return results.select("customer_id", F.inline("findings")).where(
        F.col("offending_rows") > 0
    )


def find_orphan_keys(
    facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return fact foreign keys with no dimension row. The unknown member key is always valid."""
    missing_keys = {
        "date": F.when(
            ~in_standard_calendar(F.to_date("order_date")), date_key("order_date")
        ),
        "customer": F.when(~F.col("customer_known"), F.col("customer_key")),
        "product": F.when(~F.col("product_known"), F.col("product_key")),
    }
    return (
        with_key_checks(facts, dim_customer, dim_product)
        .withColumns(missing_keys)
        .unpivot("order_id", list(missing_keys), "dimension_name", "missing_key")
        .where(F.col("missing_key") != UNKNOWN_KEY)
        .groupBy("dimension_name", "missing_key")
        .agg(
            F.count("*").alias("order_count"), F.min("order_id").alias("first_order_id")
        )
    )


def member_coverage(
    facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return the monthly share of net sales with both a known customer and a known product."""
    is_guest = F.col("customer_id").isNull()
    is_covered = F.col("customer_known") & F.col("product_known")
    return (
        with_key_checks(facts, dim_customer, dim_product)
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_guest).alias("guest_orders"),
            F.count_if(~is_guest & ~F.col("customer_known")).alias(
                "unknown_customer_orders"
            ),
            F.count_if(~F.col("product_known")).alias("unknown_product_orders"),
            F.sum(net()).alias("net_amount"),
            F.sum(F.when(is_covered, net()).otherwise(0)).alias("covered_net_amount"),
        )
        .withColumn("coverage", safe_divide("covered_net_amount", "net_amount"))
    )
