"""Tests for querying registered views by SQL name and after reloading the fact table."""

from datetime import datetime

import pytest

from panelspark.jobs.loading import load_folder
from panelspark.jobs.serving import query_views
from panelspark.operators.views import VIEWS
from panelspark.plans import catalog, views
from tests.compare import assert_rows, collect_rows
from tests.odd_tables import write_table


@pytest.mark.parametrize("name", VIEWS)
def test_view_query_registers_sql_view(spark, odd_dir, name):
    expected = collect_rows(catalog.queries()[f"view_{name}"](spark, odd_dir))
    assert_rows(spark.sql(f"SELECT * FROM {name}"), expected)


def test_reload_applies_corrections_and_retains_rows_of_emptied_files(spark, tmp_path):
    initial_ts = datetime(2025, 6, 30)
    update_ts = datetime(2025, 7, 1)
    deliveries = [
        (1, "qtd_012024.csv", initial_ts, "Município;A;B\nX;3;2"),
        (2, "qtd_012024.csv", update_ts, "Município;A\nX;7"),
        (3, "qtd_022024.csv", initial_ts, "Município;A\nY;6"),
        (4, "qtd_022024.csv", update_ts, ""),
    ]
    write_table(tmp_path / "extract_files.parquet", "extract_files", deliveries)
    actual = views.load_and_serve_views(spark, tmp_path)
    summary, ranking, series = (f"view_{name}" for name in VIEWS)
    columns = [
        "load_no",
        "view_name",
        "ref_month",
        "category",
        "entity_name",
        "qty",
        "qty_rank",
    ]
    assert_rows(
        actual.select(columns),
        [
            (1, summary, 1, "A", None, 3, None),
            (1, summary, 1, "B", None, 2, None),
            (1, summary, 2, "A", None, 6, None),
            (1, ranking, None, None, "Y", 6, 1),
            (1, ranking, None, None, "X", 5, 2),
            (1, series, 1, None, None, 5, None),
            (1, series, 2, None, None, 6, None),
            (2, summary, 1, "A", None, 7, None),
            (2, summary, 2, "A", None, 6, None),
            (2, ranking, None, None, "X", 7, 1),
            (2, ranking, None, None, "Y", 6, 2),
            (2, series, 1, None, None, 7, None),
            (2, series, 2, None, None, 6, None),
        ],
    )
