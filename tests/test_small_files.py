"""Tests that the task count for folder inspection scales with data size, not file count."""

import re
import uuid

import pytest

from panelspark.jobs.inspection import inspect_folder
from panelspark.operators.inspection import summarize_files
from tests.compare import assert_rows, physical_plan

OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
FILENAMES = [f"qtd_{i}_012024.csv" for i in range(120)]


@pytest.fixture
def plain_session(spark):
    """Return a session with Spark's default file open cost, which gives each file its own task."""
    session = spark.newSession()
    session.conf.unset(OPEN_COST_KEY)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    return session


def get_max_tasks_per_stage(session, folder) -> int:
    for name in FILENAMES:
        (folder / name).write_text("a;b\n1;2")
    sc = session.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        files = inspect_folder(session, folder).files
        assert_rows(
            files,
            [(name, 7, "ready", ["a", "b"], 1, [["1", "2"]]) for name in FILENAMES],
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    return max(
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    )


def test_small_files_share_tasks_and_session_config_is_unchanged(
    plain_session, tmp_path
):
    assert 1 < get_max_tasks_per_stage(plain_session, tmp_path) <= len(FILENAMES) / 10
    assert plain_session.conf.get(OPEN_COST_KEY, None) is None


def test_respects_open_cost_set_by_caller(plain_session, tmp_path):
    plain_session.conf.set(OPEN_COST_KEY, "1m")
    assert get_max_tasks_per_stage(plain_session, tmp_path) == len(FILENAMES)


def test_summarizes_null_blank_and_duplicate_files_without_aggregating_lines(spark):
    rows = [
        ("null", None),
        ("blank", "\ufeff \r\n"),
        (None, "a"),
        *[("twice", "a\n\n1\n2")] * 2,
    ]
    files = spark.createDataFrame(rows, "file_name string, csv_text string")
    file_listing = files.selectExpr("file_name", "1L AS size_bytes").distinct()
    summaries = summarize_files(file_listing, files)
    agg_inputs = re.findall(
        r"\) ObjectHashAggregate\nInput \[\d+\]: (.*)", physical_plan(summaries)
    )
    assert_rows(
        summaries.drop("size_bytes", "status"),
        [
            ("null", [], 0, None),
            ("blank", [], 0, []),
            ("twice", ["a"], 4, [["1"], ["2"], ["1"]]),
        ],
    )
    assert agg_inputs and not any(
        re.search(r"\blines#", columns) for columns in agg_inputs
    )
