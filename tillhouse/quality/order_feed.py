"""Profiling of the raw order feed before cleaning, including duplicate and invalid rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.bronze.orders import reject_reason
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import safe_divide
from tillhouse.functions.parsing import read_discount
from tillhouse.functions.text import standard_status
from tillhouse.sources.schemas import ORDER_FIELDS

# Each night is compared with a baseline from this many preceding nights. It is flagged if its
# record count is off by more than this factor, or its invalid rate rises by more than this many
# percentage points.
BASELINE_NIGHTS = 14
VOLUME_FACTOR = 2
INVALID_RATE_MARGIN_POINTS = 10


def distinct_invalid_records(records: DataFrame) -> DataFrame:
    """Return each distinct invalid record with its count and first and last delivery times."""
    return (
        records.where(reject_reason().isNotNull())
        .groupBy(*ORDER_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )


def nightly_counts(records: DataFrame, until: date | None = None) -> DataFrame:
    """Count files and records per day from the first delivery to the last, including empty days.

    ``until`` extends the range to that date, so that a stalled feed can be detected.
    """
    ingestion_date = F.to_date("delivered_at").alias("ingestion_date")
    per_file = records.groupBy(ingestion_date, "file_name").agg(
        F.count("*").alias("read"), F.count(reject_reason()).alias("invalid")
    )
    per_night = per_file.groupBy("ingestion_date").agg(
        F.count("*").alias("file_count"),
        F.sum("read").alias("records_read"),
        (F.sum("read") - F.sum("invalid")).alias("records_valid"),
        F.sum("invalid").alias("records_invalid"),
    )
    end_date = F.lit(until).cast("date")
    dates = F.sequence(
        F.coalesce(F.min(ingestion_date), end_date),
        F.greatest(F.max(ingestion_date), end_date),
    )
    date_range = records.agg(dates.alias("days"))
    calendar = date_range.select(F.explode("days").alias("ingestion_date"))
    percentages = {
        f"{kind}_pct": safe_divide(F.col(f"records_{kind}") * 100, "records_read")
        for kind in ("valid", "invalid")
    }
    return (
        calendar.join(per_night, "ingestion_date", "left")
        .fillna(0)
        .withColumns(percentages)
    )


def detect_anomalous_nights(nightly_stats: DataFrame) -> DataFrame:
    """Return the anomalous nights in ``nightly_counts`` output with their baseline medians."""
    # Emit one row for the night itself and one for each later night whose baseline includes it.
    exploded = nightly_stats.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_NIGHTS)))
    )
    records_read = F.col("records_read")
    invalid_pct = F.col("invalid_pct")
    is_current = F.col("ahead") == 0
    is_baseline = (F.col("ahead") > 0) & (records_read > 0)
    with_baseline = exploded.groupBy(
        F.date_add("ingestion_date", "ahead").alias("ingestion_date")
    ).agg(
        F.max(F.when(is_current, records_read)).alias("records_read"),
        F.median(F.when(is_baseline, records_read)).alias("usual_records"),
        F.max(F.when(is_current, invalid_pct)).alias("invalid_pct"),
        F.median(F.when(is_baseline, invalid_pct)).alias("usual_invalid_pct"),
    )
    alert = (
        F.when(records_read == 0, "no_delivery")
        .when(
            invalid_pct > F.col("usual_invalid_pct") + INVALID_RATE_MARGIN_POINTS,
            "many_rejects",
        )
        .when(records_read * VOLUME_FACTOR < F.col("usual_records"), "few_records")
        .when(records_read > F.col("usual_records") * VOLUME_FACTOR, "many_records")
    )
    date_column, *metric_columns = with_baseline.columns
    return with_baseline.select(
        date_column, alert.alias("alert"), *metric_columns
    ).dropna(subset=["alert"])


def file_counts(records: DataFrame, file_names: DataFrame) -> DataFrame:
    """Count corrupt, invalid and valid records in each listed CSV file, including empty files."""
    is_parsed = F.col("corrupt_text").isNull()
    counts = records.groupBy("file_name").agg(
        F.count("*").alias("records_read"),
        F.count_if(~is_parsed).alias("records_corrupt"),
        F.count_if(is_parsed & reject_reason().isNotNull()).alias("records_invalid"),
        F.count_if(is_parsed & reject_reason().isNull()).alias("records_valid"),
    )
    per_file = file_names.join(counts, "file_name", "left").fillna(0)
    return per_file.withColumn(
        "corrupt_share", safe_divide("records_corrupt", "records_read")
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile each field's nulls, blanks, padding, cardinality and lengths per delivery month."""
    with_month = records.withColumn("delivery_month", month_start("delivered_at"))
    unpivoted = with_month.unpivot(
        "delivery_month", list(ORDER_FIELDS), "column_name", "value"
    )
    value_counts = unpivoted.groupBy("delivery_month", "column_name", "value").agg(
        F.count("*").alias("rows")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    value, trimmed = F.col("value"), F.trim("value")
    return value_counts.groupBy("delivery_month", "column_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(trimmed == "").alias("blank_count"),
        count_rows_where((trimmed != "") & (trimmed != value)).alias("padded_count"),
        F.count(value).alias("distinct_count"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
    )


def value_mappings(records: DataFrame) -> DataFrame:
    """Return each raw status and discount value with its cleaned Silver value and row count."""
    unpivoted = records.unpivot(
        [], ["status", "discount_pct"], "column_name", "raw_value"
    )
    is_status = F.col("column_name") == "status"
    return (
        unpivoted.where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(
            F.when(is_status, standard_status("raw_value")).alias("clean_status"),
            F.when(~is_status, read_discount("raw_value")).alias("clean_discount"),
            F.count("*").alias("row_count"),
        )
    )


def landing_outcomes(bronze: DataFrame, rejected: DataFrame | None) -> DataFrame:
    """Count rows and files per ingestion date and ``outcome`` ("valid" or the reject reason)."""
    columns = ("_ingestion_date", "_file_name")
    outcomes = bronze.select(*columns, F.lit("valid").alias("outcome"))
    if rejected is not None:
        outcomes = outcomes.union(rejected.select(*columns, "_reject_reason"))
    return outcomes.groupBy("_ingestion_date", "outcome").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("_file_name").alias("file_count"),
    )
