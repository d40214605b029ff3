"""Shared fixtures for the Spark session and input datasets."""

import os
from functools import partial

import pytest

from panelspark.session import build_session
from panelspark.sources.tables import SCHEMAS
from tests import by_hand, odd_tables, worked_example


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry a failed task once to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Directory of edge-case tables with nulls, duplicates, ties and malformed text."""
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Directory of empty tables."""
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        odd_tables.write_table(folder / f"{name}.parquet", name, [])
    return str(folder)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path):
    """Directory containing the five extracts of the worked example."""
    return worked_example.write_folder(tmp_path / "extracts")


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on the rows given for each table."""
    return partial(by_hand.answer, spark, tmp_path)


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(name: str, value: str) -> None:
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)
