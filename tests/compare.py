"""Helpers to compare query results with expected rows and read input tables without Spark."""

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from panelspark.sources.tables import SCHEMAS


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of an input table as dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement over the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the plans of checkpoints and writes, which do not appear in a result's own plan."""
    plans = []

    def with_plan_capture(method):
        def wrapper(self, *args, **kwargs):
            plans.append(
                physical_plan(self if isinstance(self, DataFrame) else self._df)
            )
            return method(self, *args, **kwargs)

        return wrapper

    write_methods = [
        (DataFrameWriter, name) for name in ("parquet", "json", "jdbc", "save")
    ]
    with ExitStack() as patches:
        for cls, name in [(ClassicDataFrame, "checkpoint"), *write_methods]:
            patches.enter_context(
                patch.object(cls, name, with_plan_capture(getattr(cls, name)))
            )
        yield plans


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    return exact_values, [repr(value) for value in row]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB statement's result."""
    columns, expected = run_sql(data_dir, statement)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows(df, expected)
