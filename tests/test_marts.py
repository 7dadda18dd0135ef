import pytest

from tests.comparison import assert_matches_specification
from tests.hostile_shop import EdgeCaseDataGenerator, write_extracts
from tillhouse.gold.fact_sales import import_history
from tillhouse.models.store import load_model
from tillhouse.plans.marts import publish_marts
from tillhouse.plans.nightly import import_dimensions
from tillhouse.sources.extracts import HISTORY_END, extract, extracts
from tillhouse.specification import has_specification


def test_published_marts_match_reports_on_source_extracts(spark, lake, tmp_path):
    data_dir = write_extracts(tmp_path, EdgeCaseDataGenerator(3).tables())
    import_dimensions(
        lake, *extracts(spark, data_dir, "prior_dim_customer", "prior_dim_product")
    )
    import_history(lake, extract(spark, data_dir, "order_history"))

    row_counts = publish_marts(lake, HISTORY_END)
    assert all(row_counts.values())
    for name in filter(has_specification, row_counts):
        assert_matches_specification(lake.table(f"marts/{name}").read(), name, data_dir)
    assert load_model(lake, "repeat_purchase").stages

    with pytest.raises(ValueError, match="no marts.*weather"):
        publish_marts(lake, HISTORY_END, ["weather"])
