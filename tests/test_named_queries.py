"""Test each named query against its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlake.catalog import QUERIES
from orderlake.crosscheck import has_sql
from tests.comparing import assert_matches_sql, get_query_plan, collect_rows


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, strained_spark):
    """Check the selected queries concurrently, since a single query leaves most cores idle."""
    folder = request.getfixturevalue(f"{request.param}_tables")
    session = strained_spark if request.param == "awkward" else spark

    def check_query(name: str) -> None:
        result_df = QUERIES[name](session, folder)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin", get_query_plan(result_df)
        )
        if has_sql(name):
            assert_matches_sql(result_df, name, folder)
        else:
            assert bool(collect_rows(result_df)) == (request.param != "empty")

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    with ThreadPoolExecutor(6) as pool:
        query_names = [
            case["name"] for case in cases if case["outcomes"] == request.param
        ]
        yield {name: pool.submit(check_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_rows(outcomes, name):
    outcomes[name].result()
