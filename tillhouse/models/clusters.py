"""Customer segmentation by k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.batch import report
from tillhouse.models.store import save_model
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize

MODEL_NAME = "customer_clusters"
MEASURES = ("recency_days", "order_count", "net_amount")


def fit_clusters(
    customers: DataFrame, num_clusters: int = 5, seed: int = 1
) -> PipelineModel:
    """Fit k-means on all customers, log-scaling features so outliers do not form clusters."""
    log_exprs = ", ".join(
        f"log1p(greatest(double({name}), 0)) AS log_{name}" for name in MEASURES
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in MEASURES], outputCol="logs"
        ),
        StandardScaler(inputCol="logs", outputCol="point", withMean=True),
        # Use the row solver because the block solver fails if all points are identical.
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-2, solver="row")
        .setFeaturesCol("point")
        .setPredictionCol("cluster"),
    ]
    return Pipeline(stages=stages).fit(customers)


def assign_clusters(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Assign a ``cluster`` to each customer, including those not seen in training."""
    return model.transform(customers).select(*customers.columns, "cluster")


def train_and_assign_clusters(lake: Lake, customers: DataFrame) -> DataFrame:
    """Fit and save the scaling and k-means pipeline, then assign clusters to the training data."""
    customers = materialize(customers)
    if customers.isEmpty():
        return customers.withColumn("cluster", F.lit(0))
    model = fit_clusters(customers)
    save_model(lake, MODEL_NAME, model)
    summary = model.stages[-1].summary
    report(
        MODEL_NAME, iterations=summary.numIter, squared_distance=summary.trainingCost
    )
    return assign_clusters(model, customers)
