"""Test that every query with a SQL specification returns the same results as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.comparison import assert_matches_specification
from tests.hostile_shop import EdgeCaseDataGenerator, write_extracts
from tests.settings import force_large_data_plans
from tillhouse.catalog import all_queries
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.specification import has_specification

QUERIES = {
    name: query for name, query in all_queries().items() if has_specification(name)
}


@pytest.fixture(scope="module", params=["sample", "hostile", "empty"])
def comparisons(request, spark, extracts_at, tmp_path_factory):
    """Yield futures for the selected comparisons on one dataset, keyed by query name.

    Small jobs spend most of their time waiting, so they run concurrently. The edge-case
    ("hostile") dataset also forces the query plans chosen for large data.
    """
    if request.param == "sample":
        data_dir = extracts_at(0.001)
    else:
        tables = (
            EdgeCaseDataGenerator(seed=1).tables() if request.param == "hostile" else {}
        )
        data_dir = write_extracts(tmp_path_factory.mktemp(request.param), tables)

    def check_query(name):
        expects_gate_failure = request.param == "empty" and name.startswith(
            "nightly_run"
        )
        gate_failure = pytest.raises(ConstraintViolation, match="not_empty")
        with gate_failure if expects_gate_failure else nullcontext():
            assert_matches_specification(QUERIES[name](spark, data_dir), name, data_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    plan_settings = (
        force_large_data_plans(spark) if request.param == "hostile" else nullcontext()
    )
    with plan_settings, ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(check_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_specification(comparisons, name):
    comparisons[name].result()
