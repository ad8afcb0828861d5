"""Check that each query with an exact result matches its DuckDB reference SQL in column names, types and rows."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from classmill.models.training_set import NoTrainingRowsError
from classmill.queries.catalog import all_queries
from tests.helpers import assert_matches_sql


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


EXACT_QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}

DATA_DIR_FIXTURES = ("data_dir", "awkward_dir", "empty_dir")
EMPTY_FIT_CASE = ("empty_dir", "apply_fitted_transforms")
CASES = [
    (dir_fixture, name)
    for dir_fixture in DATA_DIR_FIXTURES
    for name in EXACT_QUERIES
    if (dir_fixture, name) != EMPTY_FIT_CASE
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield a future per selected comparison, using a thread pool because serial runs would leave most cores idle."""

    def compare(query, tables_dir: str) -> None:
        assert_matches_sql(
            query(spark, tables_dir), tables_dir, get_reference_sql(query)
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (dir_fixture, name): pool.submit(
            compare, EXACT_QUERIES[name], request.getfixturevalue(dir_fixture)
        )
        for dir_fixture, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()


def test_fitting_transforms_fails_on_empty_input(spark, empty_dir):
    with pytest.raises(NoTrainingRowsError):
        EXACT_QUERIES["apply_fitted_transforms"](spark, empty_dir)
