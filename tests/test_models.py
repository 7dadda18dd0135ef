from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_specification
from tests.hostile_shop import EdgeCaseDataGenerator, write_extracts
from tests.rows import make_df, source, values
from tillhouse.models import category_suggestions, clusters, next_quarter, queries
from tillhouse.models.category_forecast import forecast_categories
from tillhouse.models.store import load_model
from tillhouse.reports.customers import compute_rfm
from tillhouse.sources.extracts import HISTORY_END, extract

PRODUCTS_SCHEMA = (
    "product_id string, product_name string, brand string, top_category_id bigint"
)


@pytest.fixture(scope="module")
def sample(extracts_at):
    return extracts_at(0.01)


def test_clusters_are_compact_and_saved_model_reproduces_assignments(
    spark, lake, sample
):
    rfm_df = compute_rfm(extract(spark, sample, "order_history"), HISTORY_END)
    clustered_df = clusters.train_and_assign_clusters(lake, rfm_df)
    assert_matches_specification(clustered_df.drop("cluster"), "customer_spend", sample)

    pdf = clustered_df.toPandas()
    features = np.log1p(
        pdf[list(clusters.MEASURES)].astype(float).clip(lower=0)
    ).to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.cluster == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.cluster).mean() > 0.95
    assert ((features - centroids[pdf.cluster]) ** 2).sum() < 0.3 * (features**2).sum()

    saved_model = load_model(lake, clusters.MODEL_NAME)
    assert values(clusters.assign_clusters(saved_model, rfm_df)) == values(clustered_df)


def test_repeat_purchase_model_meets_auc_threshold_on_holdout_quarter(
    spark, lake, sample
):
    orders = extract(spark, sample, "order_history")
    scored_df, metrics = next_quarter.predict_repeat_purchase(
        lake, orders, queries.CUTOFF
    )
    pdf = scored_df.toPandas()
    num_positives = pdf.bought_again.sum()
    num_negatives = (~pdf.bought_again).sum()
    positive_ranks = pdf.probability.rank()[pdf.bought_again]
    auc = (positive_ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )
    assert auc > 0.8 and metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert abs(pdf.probability.mean() - pdf.bought_again.mean()) < 0.08

    (features_df,) = next_quarter.build_features_at_cutoffs(
        next_quarter.aggregate_customer_days(orders), queries.CUTOFF
    )
    rescored_df = load_model(lake, "repeat_purchase").transform(features_df)
    assert values(rescored_df, *scored_df.columns) == values(scored_df)
    spec_columns = (
        "customer_id",
        "prior_orders",
        "bought_again",
        "prior_net",
        "actual_net",
    )
    assert_matches_specification(
        features_df.select(*spec_columns), "held_out_quarter", sample
    )


def test_customer_value_forecast_approximates_holdout_ranking_and_total(spark, sample):
    pdf = queries.customer_value_forecast(spark, sample).toPandas()
    actual = pdf.actual_net.astype(float)
    assert pdf.predicted_net.rank().corr(actual.rank()) > 0.55
    assert 0.6 < pdf.predicted_net.sum() / actual.sum() < 1.5


@pytest.mark.parametrize(
    "predict",
    [next_quarter.predict_repeat_purchase, next_quarter.predict_customer_value],
)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, lake, extracts_at, predict
):
    orders = extract(spark, extracts_at(0.001), "order_history")
    with_future, without_future = (
        [row[-1] for row in values(predict(lake, input_df, queries.CUTOFF)[0])]
        for input_df in (orders, orders.where(F.col("order_date") < queries.CUTOFF))
    )
    assert with_future == pytest.approx(without_future, rel=1e-9)


@pytest.mark.parametrize(
    "history", ["hostile", "one old order", "one recent order", "none"]
)
def test_customer_models_handle_edge_case_histories(spark, tmp_path, history):
    def make_order(order_date):
        return (
            "O1",
            "C1",
            "P1",
            1,
            1,
            order_date,
            1,
            Decimal(5),
            None,
            None,
            order_date,
        )

    orders = {
        "hostile": EdgeCaseDataGenerator(1).order_history(),
        "one old order": [make_order(datetime(2022, 1, 1))],
        "one recent order": [make_order(datetime(2023, 9, 30))],
        "none": [],
    }[history]
    data_dir = write_extracts(tmp_path, {"order_history": orders})
    pre_cutoff_customers = {
        row[1]
        for row in orders
        if row[1] is not None and row[5] < datetime(2023, 10, 1)
    }

    labels = values(queries.customer_clusters(spark, data_dir), "cluster")
    probabilities = values(
        queries.repeat_purchase_model(spark, data_dir), "probability"
    )
    amounts = values(queries.customer_value_forecast(spark, data_dir), "predicted_net")
    assert len(labels) == len({row[1] for row in orders} - {None}) and set(
        labels
    ) <= set(range(5))
    assert len(probabilities) == len(pre_cutoff_customers) and all(
        0 <= p <= 1 for p in probabilities
    )
    assert len(amounts) == len(pre_cutoff_customers) and all(
        0 <= amount < np.inf for amount in amounts
    )


@pytest.mark.usefixtures("spark")
def test_category_forecast_matches_least_squares_fit():
    daily_cents = np.random.default_rng(1).integers(-2000, 5000, size=45).clip(0)
    start_date = datetime(2023, 1, 1)
    orders = [
        {
            "order_date": start_date + timedelta(day),
            "unit_price": Decimal(int(amount)) / 100,
        }
        for day, amount in enumerate(daily_cents)
        if amount
    ]
    forecast = forecast_categories(
        source("order_history", *orders),
        source("prior_dim_product"),
        date(2023, 2, 15),
        45,
        10,
    )
    days = np.arange(55)
    design_matrix = np.column_stack([days, np.eye(7)[days % 7]])
    coefficients = np.linalg.lstsq(design_matrix[:45], daily_cents / 100)[0]
    _, predicted, trends = zip(
        *values(forecast, "forecast_date", "predicted_net", "daily_trend")
    )
    assert predicted == pytest.approx(design_matrix[45:] @ coefficients)
    assert trends == pytest.approx([coefficients[0]] * 10)


def test_category_suggestions_meet_accuracy_threshold(spark, sample):
    suggestions = queries.product_category_suggestions(spark, sample)
    assert category_suggestions.held_out_accuracy(suggestions)["accuracy"] > 0.7
    labels = set(values(suggestions, "top_category_id")) - {None}
    assert set(values(suggestions, "suggested_category_id")) <= labels


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("own_label", [None, 1, 2, 3])
def test_product_label_does_not_leak_into_its_suggestion(own_label):
    training_rows = [
        ("A", "Red Lamp", "Acme", 1),
        ("B", "Red Rake", None, 2),
        ("C", "Hoe", "Bolt", 2),
    ]
    for name, brand, expected in [
        (" LAMP x1 ", None, 1),
        ("", " ACME", 1),
        ("Unheard", None, 2),
    ]:
        products = make_df(
            PRODUCTS_SCHEMA, [*training_rows, ("new", name, brand, own_label)]
        )
        suggestions = category_suggestions.suggest_categories(products).where(
            "product_id = 'new'"
        )
        assert values(suggestions, "suggested_category_id") == [expected]
