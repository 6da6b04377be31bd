"""Tests that each catalog query with reference SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.operators.groups import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS_SETTING
from shelfcast.plans.catalog import catalog
from tests.helpers import assert_same_table, run_sql, get_reference_sql

# Each case is a data directory fixture and the row count above which groups are split across tasks.
CASES = {
    "sample": ("small_dir", DEFAULT_MAX_GROUP_ROWS),
    "awkward": ("awkward_dir", DEFAULT_MAX_GROUP_ROWS),
    "awkward_split": ("awkward_dir", 39),
    "empty": ("empty_dir", DEFAULT_MAX_GROUP_ROWS),
}

EMPTY_INPUT_ERRORS = {
    "temporal_split": "no train date",
    "origin_features": "no series can be forecast",
}

QUERIES = {name: query for name, query in catalog().items() if get_reference_sql(query)}


@pytest.fixture(scope="module", params=CASES)
def case(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(request, case):
    return request.getfixturevalue(CASES[case][0])


@pytest.fixture(scope="module")
def results(spark, request, case, data_dir):
    """Return a future for each selected query. Queries run concurrently because each leaves most cores idle."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    spark.conf.set(MAX_GROUP_ROWS_SETTING, CASES[case][1])
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_query, name) for name in sorted(selected)}
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)
    return futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(case, data_dir, results, name):
    if case == "empty" and name in EMPTY_INPUT_ERRORS:
        with pytest.raises(ValueError, match=EMPTY_INPUT_ERRORS[name]):
            results[name].result()
    else:
        assert_same_table(
            results[name].result(), run_sql(get_reference_sql(QUERIES[name]), data_dir)
        )
