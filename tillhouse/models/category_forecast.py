"""Daily revenue forecast per top-level category, using a linear trend and weekday intercepts."""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import net
from tillhouse.functions.text import or_unknown

_DAYS_PER_WEEK = 7


def forecast_categories(
    orders: DataFrame,
    dim_product: DataFrame,
    first_forecast_day: date,
    training_days: int = 730,
    forecast_days: int = 28,
) -> DataFrame:
    """Forecast daily net revenue per category by least squares on the preceding ``training_days``.

    Days without orders count as 0, so all categories share one design matrix and the fit has a
    closed form: the slope is fitted on day offsets centred within each weekday, and each weekday's
    line passes through its mean. This requires eight sums per category.
    """
    if training_days <= _DAYS_PER_WEEK:
        raise ValueError("a trend needs more than a week of training days")
    start = first_forecast_day - timedelta(training_days)
    weekdays = [
        range(weekday, training_days, _DAYS_PER_WEEK)
        for weekday in range(_DAYS_PER_WEEK)
    ]
    mean_offsets = [fmean(days) for days in weekdays]
    sum_squares = sum(
        (day - mean) ** 2 for days, mean in zip(weekdays, mean_offsets) for day in days
    )

    elapsed = F.col("elapsed")
    centred_day = elapsed - F.lit(mean_offsets)[elapsed % _DAYS_PER_WEEK]
    with_elapsed = orders.withColumn("elapsed", F.datediff("order_date", F.lit(start)))
    product_totals = (
        with_elapsed.where(elapsed.between(0, training_days - 1)).groupBy(
            "product_id", (elapsed % _DAYS_PER_WEEK).alias("weekday")
        )
        # Mean offsets are multiples of 0.5, so these decimal sums are exact.
        .agg(
            F.sum(net()).alias("net"),
            F.sum(net() * centred_day.cast("decimal(8,1)")).alias("moment"),
        )
    )
    weekday_means = [
        F.sum(F.when(F.col("weekday") == weekday, F.col("net")).otherwise(0)).cast(
            "double"
        )
        / len(days)
        for weekday, days in enumerate(weekdays)
    ]
    coefficients = (
        product_totals.join(
            dim_product.select("product_id", "category_l1"), "product_id", "left"
        )
        .groupBy(or_unknown("category_l1"))
        .agg(
            (F.sum("moment").cast("double") / sum_squares).alias("daily_trend"),
            F.array(*weekday_means).alias("means"),
        )
    )
    horizon = F.sequence(F.lit(training_days), F.lit(training_days + forecast_days - 1))
    predicted = (
        F.col("means")[elapsed % _DAYS_PER_WEEK] + F.col("daily_trend") * centred_day
    )
    return coefficients.withColumn("elapsed", F.explode(horizon)).select(
        "category_l1",
        F.date_add(F.lit(start), elapsed).alias("forecast_date"),
        predicted.alias("predicted_net"),
        "daily_trend",
    )
