"""Read and parse CRM API responses landed as raw JSON."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.landing import read_landing_files
from tillhouse.sources.schemas import CUSTOMER_FIELDS, SCHEMAS, build_string_schema

_RESPONSE_SCHEMA = (
    f"struct<data array<struct<{build_string_schema(CUSTOMER_FIELDS)}>>, _end string>"
)
_WRAPPER_SCHEMA = f"replies array<{_RESPONSE_SCHEMA}>, unreadable string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def read_page_files(
    spark: SparkSession, landing: str, pattern: str = "*.json"
) -> DataFrame:
    """Read one API response per landing file as ``page_id``, ``fetched_at`` and ``payload``.

    ``page_id`` is a hash of the file name, and ``fetched_at`` is the file's modification time.
    """

    def read_files(path_glob: str) -> DataFrame:
        return spark.read.text(path_glob, wholetext=True).select(
            F.xxhash64("_metadata.file_name").alias("page_id"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.col("value").alias("payload"),
        )

    return read_landing_files(spark, landing, pattern, SCHEMAS["crm_pages"], read_files)


def page_records(payload_column: str) -> Column:
    """Parse a response into an array of customer records, or null if it is malformed.

    A valid response is exactly one JSON object whose ``data`` field is an array of objects.
    Spark's parser ignores anything after the first value, so the response is wrapped in an array
    and followed by a sentinel, which must parse as the second element.
    """
    wrapped = F.concat(
        F.lit('{"replies": ['), F.col(payload_column), F.lit(', {"_end": "reached"}]}')
    )
    parsed = F.from_json(wrapped, _WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS)
    # Bind the result to a lambda variable so the JSON is parsed only once.
    return F.transform(F.array(parsed), _records_if_valid)[0]


def _records_if_valid(parsed: Column) -> Column:
    responses = parsed["replies"]
    records = F.get(responses, 0)["data"]
    is_single_response = (F.size(responses) == 2) & (
        F.get(responses, 1)["_end"] == "reached"
    )
    all_objects = F.forall(records, lambda record: record.isNotNull())
    return F.when(
        parsed["unreadable"].isNull() & is_single_response & all_objects, records
    )
