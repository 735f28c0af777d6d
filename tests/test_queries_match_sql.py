"""Every query expressible in SQL matches its reference SQL on each test dataset."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from flowsieve.__main__ import discover_queries
from flowsieve.queries import (
    audits_sql,
    cleaning_sql,
    duplicates_sql,
    profiles_sql,
    reports_sql,
    statistics_sql,
    storage_sql,
    traffic_sql,
)
from flowsieve.session import settings
from tests.support import DATA_DIR_FIXTURES, LOW_THRESHOLD_CONF
from tests.support.compare import assert_matches_sql

QUERIES = discover_queries()
SQL_MODULES = (
    audits_sql,
    cleaning_sql,
    duplicates_sql,
    profiles_sql,
    reports_sql,
    statistics_sql,
    storage_sql,
    traffic_sql,
)
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module", params=DATA_DIR_FIXTURES)
def comparisons(request, spark) -> dict[str, Future]:
    """Run the selected query comparisons concurrently, since each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir
        )

    conf_overrides = LOW_THRESHOLD_CONF if request.param == "odd_dir" else {}
    with settings(spark, conf_overrides), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in query_names}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
