"""Fixtures for testing every operator on edge-case and empty corpora, and for fault injection."""

from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from panelspark.llm import token_records, warc
from panelspark.sources.paths import drafted_file
from tests.llm import corpus


@pytest.fixture(scope="session", params=["odd", "empty"])
def odd_rows(request):
    """``(doc_id, text, source)`` rows, parametrized over the edge-case and empty corpora."""
    return corpus.edge_case_rows() if request.param == "odd" else []


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """``odd_rows`` as a DataFrame with extra columns that conflict with internal column names."""
    return corpus.make_df_with_conflicting_columns(spark, odd_rows)


@pytest.fixture(scope="module")
def lost_writers():
    """Fail the first attempt of every write task: even partitions just before their file is
    committed, odd partitions just after."""

    @contextmanager
    def flaky_drafted_file(uri, name):
        task_context = TaskContext.get()
        with drafted_file(uri, name) as stream:
            yield stream
            assert (
                task_context.attemptNumber() or task_context.partitionId() % 2
            ), "lost by the test"
        assert task_context.attemptNumber(), "lost by the test"

    with pytest.MonkeyPatch.context() as patch:
        for module in (token_records, warc):
            patch.setattr(module, "drafted_file", flaky_drafted_file)
        yield
