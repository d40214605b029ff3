"""Tests for tables, releases, CSV folder I/O and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import format_string, lit

from panelspark.sources.folder import read_folder, write_files
from panelspark.sources.store import Table, get_latest_release_path, new_release
from panelspark.sources.workspace import get_shared_folder
from tests.compare import assert_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "name string, value int")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path, key=["name"])


def test_upsert_replaces_by_key_with_snapshot_isolation(table, rows):
    table.upsert(rows(("a", 1), ("b", 1), (None, 1)), step=1)
    first_snapshot = table.read()
    table.upsert(rows(("a", 2), (None, 2)))
    table.append(rows(("a", 3)))
    table.upsert(rows((None, 4)))
    expected = [("a", 2), ("a", 3), ("b", 1), (None, 4)]
    assert_rows(table.read(), expected)
    table.compact()
    assert (table.batch_count(), table.mark("step")) == (1, 1)
    assert_rows(table.read(), expected)
    assert_rows(first_snapshot, [("a", 1), ("b", 1), (None, 1)])


def test_commit_fails_after_concurrent_write(table, rows):
    staged_batch = table.stage(rows(("a", 1)))
    table.append(rows(("b", 2)))
    with pytest.raises(RuntimeError, match="another job"):
        table.commit(staged_batch)
    assert_rows(table.read(), [("b", 2)])


def test_latest_release_ignores_incomplete_release(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_latest_release_path(spark, tmp_path)
    for _ in range(11):
        with new_release(spark, tmp_path) as completed_path:
            pass
    with pytest.raises(KeyError), new_release(spark, tmp_path):
        raise KeyError
    assert get_latest_release_path(spark, tmp_path) == completed_path


def test_file_names_with_special_characters_round_trip(spark, tmp_path):
    names = ["a b.csv", "100%.csv", "a+é#?.csv", "a:b.csv", "[x]{y}*.csv", "a\\b\n.csv"]
    names += ["_a.csv", ".a.csv", "%5Fa.csv", "a%2Fb.csv"]
    files = [(name, f"\ufeff{name}\r\nã") for name in names] + [("empty.csv", "")]
    folder = tmp_path / "a folder [1]"
    write_files(
        spark.createDataFrame(files, "file_name string, csv_text string"), folder
    )
    (folder / "other.txt").write_text("not an extract")
    (folder / "year=2023").mkdir()
    (folder / "year=2023" / "archived.csv").write_text("not in this folder")
    assert_rows(read_folder(spark, folder), files)
    assert list(tmp_path.iterdir()) == [folder]


def test_write_files_prevents_path_traversal(spark, tmp_path):
    files = spark.createDataFrame(
        [("../up.csv", "a")], "file_name string, csv_text string"
    )
    write_files(files, tmp_path / "folder")
    assert_rows(read_folder(spark, tmp_path / "folder"), [("..%2Fup.csv", "a")])


def test_task_retry_after_mid_write_failure_leaves_no_partial_file(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 25 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost by the test")
            yield batch

    text = format_string("%d\n", "id").alias("csv_text")
    lines = spark.range(300_000, numPartitions=1).select(
        lit("a.csv").alias("file_name"), text
    )
    write_files(lines.mapInArrow(fail_first_attempt, lines.schema), tmp_path)
    expected_text = "".join(f"{i}\n" for i in range(300_000))
    assert_rows(read_folder(spark, tmp_path), [("a.csv", expected_text)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
