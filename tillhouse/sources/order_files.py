"""Read CSV order exports.

The readers return the order fields, ``file_name``, ``delivered_at`` and ``corrupt_text``, which
holds the raw text of a record that has too few or too many fields and is null otherwise.
"""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.sources.landing import read_landing_files
from tillhouse.sources.schemas import ORDER_FIELDS, build_string_schema
from tillhouse.storage.scratch import materialize

ORDER_FILE_PATTERN = "orders*.csv"

# Exports have a header row, allow line breaks in quoted fields, and escape quotes by doubling them.
CSV_DIALECT = {"header": True, "multiLine": True, "quote": '"', "escape": '"'}

RECORDS_PER_PART = 500_000

_RECORD_SCHEMA = f"{build_string_schema(ORDER_FIELDS)}, corrupt_text string"
_DELIVERED_RECORD_SCHEMA = f"{_RECORD_SCHEMA}, file_name string, delivered_at timestamp"

# The CSV parser fails the whole file if one record exceeds maxColumns. Files that might contain
# such a record are split into records first, and only those with the right field count are parsed.
_PARSER_MAX_COLUMNS = 1 << 20

_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "corrupt_text",
    "maxColumns": str(_PARSER_MAX_COLUMNS),
    # Disable escaping of the escape character. The default would drop quoted NUL characters.
    "charToEscapeQuoteEscaping": "\uffff",
}

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"[^,]*+|[^",][^,]*+)?+'


def read_order_files(
    spark: SparkSession,
    landing: str,
    delivered_at: datetime | None = None,
    pattern: str = ORDER_FILE_PATTERN,
    single_line: bool = False,
) -> DataFrame:
    """Read the landing files matching ``pattern``, returning an empty DataFrame if none match.

    ``delivered_at`` defaults to each file's modification time. Each file is read by a single task
    unless ``single_line`` is set, which requires that no field contains a line break.
    """
    # Spark returns the name URI-encoded. Escape "+" so that it is not decoded as a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    delivery_time = (
        F.lit(delivered_at)
        if delivered_at
        else F.col("_metadata.file_modification_time")
    )

    def read_files(path_glob: str) -> DataFrame:
        parsed_df = _reader(spark, _RECORD_SCHEMA).csv(
            path_glob, multiLine=not single_line
        )
        lines_df = spark.read.text(path_glob, lineSep="\n")
        return _build_records(
            parsed_df, lines_df, file_name=file_name, delivered_at=delivery_time
        )

    return read_landing_files(
        spark, landing, pattern, _DELIVERED_RECORD_SCHEMA, read_files
    )


def list_archived_order_files(
    archive_df: DataFrame, pattern: str = ORDER_FILE_PATTERN
) -> DataFrame:
    """Return the distinct archived ``file_name`` values matching a pattern with ``*`` wildcards."""
    regex = ".*".join(map(re.escape, pattern.split("*")))
    file_names_df = archive_df.select("file_name").distinct()
    return file_names_df.where(F.col("file_name").rlike(rf"(?s)\A{regex}\z"))


def restore_order_files(
    archive_df: DataFrame,
    landing: str,
    pattern: str = ORDER_FILE_PATTERN,
    records_per_part: int = RECORDS_PER_PART,
) -> DataFrame:
    """Restore archived exports to a new landing directory and read those matching ``pattern``.

    The archive has one row per raw CSV record. Multiline CSV is not splittable, so each export is
    written as a directory of size-limited part files, each with a header.
    """
    spark = archive_df.sparkSession
    records_df = archive_df.withColumn(
        "part", F.floor(F.col("record_no") / records_per_part)
    )
    parts_df = materialize(
        records_df.groupBy("file_name", "part").agg(
            F.max("delivered_at").alias("delivered_at"),
            F.bool_or(F.col("record_text") != "").alias("has_text"),
        )
    )
    (
        records_df.unionByName(_replicate_headers(parts_df), allowMissingColumns=True)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", F.asc_nulls_first("record_no"))
        .select("file_name", "part", "record_text")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file_name", "part")
        .text(landing)
    )

    csv_reader = _reader(spark, f"{_RECORD_SCHEMA}, file_name string").options(
        basePath=landing, lineSep="\n"
    )
    deliveries_df = parts_df.groupBy("file_name").agg(
        F.max("delivered_at").alias("delivered_at")
    )

    def read_files(path_glob: str) -> DataFrame:
        text_reader = spark.read.schema("value string, file_name string").option(
            "basePath", landing
        )
        file_columns = {name: F.col(name) for name in ("file_name", "part")}
        orders_df = _build_records(
            csv_reader.csv(path_glob),
            text_reader.text(path_glob, lineSep="\n"),
            **file_columns,
        )
        return lookup(orders_df, {"file_name": deliveries_df}, ["part"]).drop("part")

    return read_landing_files(
        spark, landing, f"file_name={pattern}", _DELIVERED_RECORD_SCHEMA, read_files
    )


def _replicate_headers(parts_df: DataFrame) -> DataFrame:
    """Generate a header row for every part after the one containing the original header."""
    header_part = F.min(F.when(F.col("has_text"), F.col("part"))).over(
        Window.partitionBy("file_name")
    )
    headerless_df = parts_df.withColumn("own_header", header_part).where(
        F.col("part") > F.col("own_header")
    )
    return headerless_df.select(
        "file_name", "part", F.lit(",".join(ORDER_FIELDS)).alias("record_text")
    )


def _reader(spark: SparkSession, schema: str) -> DataFrameReader:
    return spark.read.schema(schema).options(**CSV_DIALECT, **_PARSER_OPTIONS)


def _build_records(
    parsed_df: DataFrame, lines_df: DataFrame, **file_columns: Column
) -> DataFrame:
    """Return records with file metadata, parsing raw lines for files that may exceed maxColumns."""
    path = F.col("_metadata.file_path")
    line = F.col("value")
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    # An interior line of a multiline record can only add fields if it closes a quoted field.
    may_continue = line.contains('",') & line.rlike(
        f'\\A{_QUOTED_CONTENT_PATTERN}",[^"]*+"'
    )
    max_fields = (
        2 * F.max(comma_count)
        + F.sum(F.when(may_continue, comma_count).otherwise(0))
        + 1
    )
    bounds_df = lines_df.groupBy(path.alias("path")).agg(max_fields.alias("fields"))
    wide_paths = [
        row.path
        for row in bounds_df.where(F.col("fields") >= _PARSER_MAX_COLUMNS).collect()
    ]

    columns = [*ORDER_FIELDS, "corrupt_text", *file_columns]
    if not wide_paths:
        return parsed_df.withColumns(file_columns).select(columns)
    within_limit_df = (
        parsed_df.where(~path.isin(wide_paths))
        .withColumns(file_columns)
        .select(columns)
    )
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    wide_df = lines_df.where(path.isin(wide_paths)).withColumns(
        {**file_columns, "path": path, "place": position}
    )
    return within_limit_df.union(
        _parse_records_from_lines(wide_df, list(file_columns)).select(columns)
    )


def _parse_records_from_lines(
    lines_df: DataFrame, file_columns: list[str]
) -> DataFrame:
    """Reassemble lines into CSV records and parse those with the expected field count."""
    line, text = F.col("value"), F.col("text")
    file_window = Window.partitionBy("path").orderBy("place")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    # A line with an odd quote count closes an open quoted field. If none is open, it may open one.
    has_odd_quotes = F.regexp_count(line, F.lit('"')) % 2 == 1
    toggles_quoting = has_odd_quotes & line.rlike(
        f'\\A(?:{_CSV_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\\z'
    )
    last_reset = F.max(
        F.when(has_odd_quotes & ~toggles_quoting, F.col("toggled"))
    ).over(preceding_window)
    starts_record = (F.col("toggled") - F.zeroifnull(last_reset)) % 2 == 0
    joined_lines = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", line)))["value"], "\n"
    )
    records_df = (
        lines_df.withColumn(
            "toggled", F.count_if(toggles_quoting).over(preceding_window)
        )
        .withColumn("start", F.when(starts_record, F.col("place")))
        .withColumn("start", F.max("start").over(file_window))
        .groupBy("path", "start", *file_columns)
        .agg(F.regexp_replace(joined_lines, r"\r\z", "").alias("text"))
        .where(text != "")
        .withColumn("header", F.min("start").over(Window.partitionBy("path")))
        .where(F.col("start") != F.col("header"))
    )
    is_valid = text.rlike(
        f"\\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(ORDER_FIELDS) - 1}}}\\z"
    )
    options = {
        **_PARSER_OPTIONS,
        "quote": CSV_DIALECT["quote"],
        "escape": CSV_DIALECT["escape"],
    }
    return records_df.select(
        F.when(
            is_valid,
            F.from_csv(text, _RECORD_SCHEMA, options).dropFields("corrupt_text"),
        ).alias("fields"),
        F.when(~is_valid, text).alias("corrupt_text"),
        *file_columns,
    ).select("fields.*", "corrupt_text", *file_columns)
