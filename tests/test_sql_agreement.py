"""Tests that every query with a SQL equivalent matches that statement's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from panelspark.operators import scaling
from panelspark.plans import catalog
from tests.compare import assert_matches_sql

STATEMENTS = catalog.sql_statements()


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(spark, request):
    """Run the selected comparisons on one dataset. Each is small, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)

    def compare_with_sql(name: str) -> None:
        query = catalog.queries()[name]
        if (name, request.param) == ("clean_extracts", "empty_dir"):
            with pytest.raises(FileNotFoundError, match="no file is named"):
                query(spark, data_dir)
        else:
            assert_matches_sql(query(spark, data_dir), data_dir, STATEMENTS[name])

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in query_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "clean_extracts",
        "dashboard_refresh",
        "category_concentration",
    ],
)
def test_query_matches_sql_on_large_input_code_path(
    spark, odd_dir, monkeypatch, configure, name
):
    monkeypatch.setattr(scaling, "TASK_BYTES", 0)
    monkeypatch.setattr(scaling.broadcast_if_small, "__defaults__", (0,))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_matches_sql(
        catalog.queries()[name](spark, odd_dir), odd_dir, STATEMENTS[name]
    )
