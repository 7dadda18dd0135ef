"""Predict each customer's repeat purchase probability and net spend for the next quarter.

Models are trained on the quarter before the cut-off, with features as of that quarter's start and
labels from the quarter itself. Customers are then scored on their features as of the cut-off.
Later orders are used only for evaluation.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.functions.money import count_and_net
from tillhouse.models.store import save_model
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize

QUARTER = timedelta(days=92)
RECENT_DAYS = (30, 92, 183, 365)
FEATURES = (
    "log_idle_days",
    "log_tenure",
    "log_visits",
    "log_orders",
    *(f"log_visits_{days}" for days in RECENT_DAYS),
)

# Pseudo-count that shrinks a customer's average order value towards the global average.
PRIOR_ORDERS = 5


def aggregate_customer_days(orders: DataFrame) -> DataFrame:
    """Aggregate order count and net amount per customer and day, excluding null customer IDs."""
    customer_orders = orders.where(F.col("customer_id").isNotNull())
    return customer_orders.groupBy(
        "customer_id", F.to_date("order_date").alias("day")
    ).agg(*count_and_net())


def build_features_at_cutoffs(
    customer_days: DataFrame, *cutoffs: date
) -> list[DataFrame]:
    """Build ``FEATURES`` and next-quarter labels at each cut-off for customers with prior orders.

    All cut-offs are computed in a single pass over the output of ``aggregate_customer_days``.
    """
    snapshots = {
        f"at_{cutoff:%Y%m%d}": _features_at_cutoff(cutoff) for cutoff in cutoffs
    }
    aggregates = [snapshot.alias(name) for name, snapshot in snapshots.items()]
    customers = materialize(customer_days.groupBy("customer_id").agg(*aggregates))
    return [
        customers.select("customer_id", f"{name}.*").where(F.col("prior_orders") > 0)
        for name in snapshots
    ]


def fit_repeat_purchase(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts the ``probability`` of a repeat purchase."""
    return _fit(
        examples, "bought_again", "binomial", "probability", without_examples="0.5"
    )


def fit_customer_value(examples: DataFrame) -> PipelineModel:
    """Fit ``predicted_net`` as order count (Poisson regression) times smoothed order value."""
    global_avg = examples.agg(
        F.try_divide(F.sum("prior_net"), F.sum("prior_orders"))
    ).first()[0]
    smoothed_avg = (
        f"(double(prior_net) + {PRIOR_ORDERS * float(global_avg or 0)!r})"
        f" / (prior_orders + {PRIOR_ORDERS})"
    )
    count_model = _fit(
        examples, "actual_orders", "poisson", "orders", without_examples="prior_orders"
    )
    value_stage = _make_column_transformer(
        "predicted_net", f"greatest(orders * {smoothed_avg}, 0)"
    )
    return PipelineModel([*count_model.stages, value_stage])


def predict_repeat_purchase(
    lake: Lake, orders: DataFrame, cutoff: date
) -> tuple[DataFrame, Report]:
    """Train and save the repeat purchase model. Return scored customers and holdout metrics."""
    scored = _train_and_score(
        lake, "repeat_purchase", fit_repeat_purchase, orders, cutoff
    )
    labelled = scored.select(
        "probability", F.col("bought_again").cast("double").alias("label")
    )
    metrics = labelled.agg(
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("true_share"),
    ).first()
    auc = None
    if metrics.true_share not in (None, 0, 1):
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            labelled
        )
    eval_report = report("repeat_purchase", **metrics.asDict(), area_under_roc=auc)
    return (
        scored.select("customer_id", "prior_orders", "bought_again", "probability"),
        eval_report,
    )


def predict_customer_value(
    lake: Lake, orders: DataFrame, cutoff: date
) -> tuple[DataFrame, Report]:
    """Train and save the customer value model. Return scored customers and holdout metrics."""
    scored = _train_and_score(
        lake, "customer_value", fit_customer_value, orders, cutoff
    )
    predicted = F.col("predicted_net")
    actual = F.col("actual_net").cast("double")
    metrics = scored.agg(
        F.avg(F.abs(predicted - actual)).alias("mean_absolute_error"),
        F.try_divide(F.sum(predicted), F.sum(actual)).alias("predicted_to_actual"),
    ).first()
    eval_report = report("customer_value", **metrics.asDict())
    return (
        scored.select("customer_id", "prior_net", "actual_net", "predicted_net"),
        eval_report,
    )


def _features_at_cutoff(cutoff: date) -> Column:
    day = F.col("day")
    is_prior = day < cutoff
    is_next_quarter = (day >= cutoff) & (day < cutoff + QUARTER)
    age_days = F.when(is_prior, F.datediff(F.lit(cutoff), day))

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    feature_exprs = (
        F.min(age_days),
        F.max(age_days),
        F.count(age_days),
        sum_if("order_count", is_prior),
        *(F.count_if(age_days <= days) for days in RECENT_DAYS),
    )
    return F.struct(
        *(
            F.log1p(expr).alias(name)
            for name, expr in zip(FEATURES, feature_exprs, strict=True)
        ),
        sum_if("order_count", is_prior).alias("prior_orders"),
        sum_if("net_amount", is_prior).alias("prior_net"),
        sum_if("order_count", is_next_quarter).alias("actual_orders"),
        sum_if("net_amount", is_next_quarter).alias("actual_net"),
        F.bool_or(is_next_quarter).alias("bought_again"),
    )


def _train_and_score(
    lake: Lake,
    model_name: str,
    fit: Callable[[DataFrame], PipelineModel],
    orders: DataFrame,
    cutoff: date,
) -> DataFrame:
    examples, customers = build_features_at_cutoffs(
        aggregate_customer_days(orders), cutoff - QUARTER, cutoff
    )
    model = fit(examples)
    save_model(lake, model_name, model)
    return model.transform(customers)


def _fit(
    examples: DataFrame,
    label_col: str,
    family: str,
    prediction_col: str,
    without_examples: str,
) -> PipelineModel:
    """Fit a GLM, or fall back to a SQL expression if the labels are constant or there are none."""
    labelled = examples.withColumn("label", F.col(label_col).cast("double"))
    min_label, max_label = labelled.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        fallback_expr = without_examples if min_label is None else repr(min_label)
        return PipelineModel([_make_column_transformer(prediction_col, fallback_expr)])
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GeneralizedLinearRegression(
            family=family, predictionCol=prediction_col, regParam=0.01
        ),
    ]
    return Pipeline(stages=stages).fit(labelled)


def _make_column_transformer(column: str, expression: str) -> Transformer:
    return SQLTransformer(
        statement=f"SELECT *, double({expression}) AS {column} FROM __THIS__"
    )
