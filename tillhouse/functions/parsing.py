"""Strict parsers for numeric and datetime strings. Invalid input returns null instead of raising.

Spark's casts accept formats the feeds do not allow (exponents, tabs, dates without a time), so
each parser validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_DECIMAL_PATTERN = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *"
_UNSIGNED_NUMBER_PATTERN = r"[0-9]+(\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    text = F.col(column)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def read_integer(column: str) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding spaces but no decimal point."""
    return _cast_if_matches(column, _INTEGER_PATTERN, "int")


def read_price(column: str) -> Column:
    """Parse a plain decimal number, rounding half up to two decimal places."""
    return _cast_if_matches(column, _DECIMAL_PATTERN, "decimal(10,2)")


def read_discount(column: str) -> Column:
    """Parse a discount such as ``0.1`` or ``10%`` into a fraction with four decimal places.

    Percentages use the first unsigned number in the string, so ``save 20%`` parses as 0.2.
    """
    percent = F.regexp_extract(column, _UNSIGNED_NUMBER_PATTERN, 0).try_cast(
        "decimal(5,2)"
    )
    fraction = _cast_if_matches(column, _DECIMAL_PATTERN, "decimal(5,4)")
    is_percentage = F.col(column).contains("%")
    return F.when(is_percentage, (percent / 100).cast("decimal(5,4)")).otherwise(
        fraction
    )


def read_date(column: str) -> Column:
    """Parse a valid date in the exact format ``yyyy-MM-dd``."""
    return _cast_if_matches(column, _DATE_PATTERN, "date")


def read_timestamp(column: str, separator: str = " ") -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd<separator>HH:mm:ss``."""
    return _cast_if_matches(
        column, _DATE_PATTERN + separator + _TIME_PATTERN, "timestamp"
    )
