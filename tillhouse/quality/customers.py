"""Data quality checks and identity resolution for CRM customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_text, is_missing, is_segment
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.silver.customers import standardize_customers, surviving_records

# Exactly one @, a non-empty local part, a domain with an interior dot, and no whitespace.
EMAIL_PATTERN = r"\A[^@ \t\r\n]+@[^@ \t\r\n][^@ \t\r\n.]*\.[^@ \t\r\n]+\z"

# Addresses in this domain are placeholders, which many unrelated accounts share.
PLACEHOLDER_DOMAIN = ".invalid"

HOUSEHOLD_FIELDS = ("first_name", "last_name", "street", "city")


def find_record_issues(bronze: DataFrame) -> DataFrame:
    """Return one row per data quality issue in the record that Silver keeps for each customer."""
    latest_records = surviving_records(bronze).withColumn(
        "has_segment", is_segment("segment")
    )
    checks = {
        "missing_email": is_missing("email"),
        "bad_email": ~is_missing("email") & ~F.col("email").rlike(EMAIL_PATTERN),
        "defaulted_segment": ~F.col("has_segment"),
        "missing_name": is_missing("first_name") | is_missing("last_name"),
        "missing_place": is_missing("city") | is_missing("country"),
        "bad_dates": F.col("registration_date").isNull()
        | F.col("last_updated").isNull(),
    }
    issues = F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    exploded = standardize_customers(latest_records).select(
        "customer_id", F.explode(issues).alias("issue"), "_ingested_at"
    )
    return exploded.where(F.col("issue").isNotNull())


def resolve_identities(records: DataFrame) -> DataFrame:
    """Group accounts that ever shared a non-placeholder email, or a name, street and city.

    Matches are transitive, and each group's ID is its smallest customer ID.
    """
    email = normalize_text("email")
    household = [normalize_text(name) for name in HOUSEHOLD_FIELDS]
    match_keys = F.array(
        F.when(
            email.contains("@") & ~email.endswith(PLACEHOLDER_DOMAIN), F.array(email)
        ),
        F.when(
            F.array_contains(F.array(*household), "").eqNullSafe(False),
            F.array(*household),
        ),
    )
    edges = records.select("customer_id", F.explode(match_keys).alias("clue"))
    components = find_connected_components(
        edges.where(F.col("clue").isNotNull()), "customer_id", "clue"
    )

    group_sizes = components.groupBy(F.col("leader").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    accounts = (
        records.select("customer_id").distinct().join(components, "customer_id", "left")
    )
    grouped = accounts.select(
        "customer_id", F.coalesce("leader", "customer_id").alias("group_id")
    )
    joined = lookup(grouped, {"group_id": group_sizes}, ["customer_id"]).fillna(
        1, ["group_size"]
    )
    return joined.select("customer_id", "group_id", "group_size")
