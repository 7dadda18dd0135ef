"""Date dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.functions.dates import date_key
from tillhouse.operators.upsert import insert_missing_rows
from tillhouse.storage.lake import Lake

CALENDAR_START_DATE = date(2020, 1, 1)
CALENDAR_END_DATE = date(2030, 12, 31)


def in_standard_calendar(date_col: Column) -> Column:
    """Return whether a date falls within the standard calendar range."""
    return date_col.between(CALENDAR_START_DATE, CALENDAR_END_DATE)


def build_calendar_rows(dates: DataFrame) -> DataFrame:
    """Build date dimension rows from a ``full_date`` column.

    Weeks and weekdays follow ISO 8601. Fiscal years match calendar years. No holidays are flagged.
    """
    full_date = F.col("full_date")
    weekday = F.weekday(full_date) + 1
    return dates.select(
        date_key(full_date).alias("date_key"),
        full_date,
        weekday.alias("day_of_week"),
        F.date_format(full_date, "EEEE").alias("day_name"),
        F.dayofmonth(full_date).alias("day_of_month"),
        F.dayofyear(full_date).alias("day_of_year"),
        F.weekofyear(full_date).alias("week_of_year"),
        F.month(full_date).alias("month_number"),
        F.date_format(full_date, "MMMM").alias("month_name"),
        F.quarter(full_date).alias("quarter"),
        F.year(full_date).alias("year"),
        (weekday >= 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.quarter(full_date).alias("fiscal_quarter"),
        F.year(full_date).alias("fiscal_year"),
    )


def build_standard_calendar(spark: SparkSession) -> DataFrame:
    """Build one dimension row for each date in the standard calendar range."""
    offsets = spark.range(
        (CALENDAR_END_DATE - CALENDAR_START_DATE).days + 1, numPartitions=1
    )
    full_date = F.date_add(F.lit(CALENDAR_START_DATE), F.col("id").cast("int"))
    return build_calendar_rows(offsets.select(full_date.alias("full_date")))


def build_dim_date(lake: Lake) -> Report:
    """Insert any standard calendar dates missing from the dimension."""
    inserted = insert_missing_rows(
        lake.dim_date, build_standard_calendar(lake.spark), ["date_key"]
    )
    return report(lake.dim_date.name, inserted=inserted)


def add_missing_order_dates(lake: Lake, orders: DataFrame) -> Report:
    """Insert order dates missing from the dimension, without filling the gaps between them."""
    dates = (
        orders.select(F.to_date("order_date").alias("full_date")).dropna().distinct()
    )
    inserted = insert_missing_rows(
        lake.dim_date, build_calendar_rows(dates), ["date_key"]
    )
    return report(lake.dim_date.name, inserted=inserted)
