"""Test that page HTML and extract text are shuffled only for parsing. All test data is synthetic."""

import re

import pytest

from panelspark.jobs.loading import extract_and_load
from panelspark.operators import requests, scaling
from panelspark.operators.extracts import split_large_files
from panelspark.sources.tables import read_table
from tests.compare import assert_rows, physical_plan


def get_shuffles_with_column(column: str, plan: str) -> list[str]:
    """Return the input columns of each shuffle that includes the given column."""
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [columns for columns in shuffles if f"{column}#" in columns]


@pytest.mark.parametrize("broadcast", [True, False])
def test_pages_are_shuffled_once_and_prefiltered_when_broadcasting(
    spark, configure, monkeypatch, broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    if not broadcast:
        monkeypatch.setattr(scaling, "BROADCAST_BYTES", 0)
    pages_df = spark.range(20).selectExpr(
        "id AS page_id",
        "concat('a', id % 4) AS area_code",
        "DATE '2024-01-01' AS period_start",
        "'qtd_aprovada' AS measure_name",
        "timestamp_seconds(id) AS fetched_at",
        "concat('<pre>page;', id) AS html",
    )
    requests_df = pages_df.filter("page_id = 1").selectExpr(
        *requests.REQUEST_KEYS, "'a1.csv' AS file_name"
    )
    attempts_df = requests.parse_attempted_pages(pages_df, requests_df)
    (shuffled_columns,) = get_shuffles_with_column("html", physical_plan(attempts_df))
    assert ("attempt#" in shuffled_columns) == broadcast
    assert_rows(
        attempts_df.select("attempt", "payload"),
        [(1, "page;1"), (2, "page;5"), (3, "page;9")],
    )
