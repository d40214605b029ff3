"""Tests for inspecting and loading a folder of externally written files."""

import pytest

from panelspark.jobs.inspection import inspect_folder
from panelspark.jobs.loading import load_folder
from panelspark.operators.inspection import file_manifest, preview_lines
from panelspark.sources.folder import read_deliveries
from tests.compare import assert_rows

LONG_CSV = '\ufeff"Município";A\r\n\r\nW;1\r\n"X;x";2;9\r\nY\r\nZ;4\r\n'
FILES = {
    "amb_qtd_aprovada_c_012024.csv": LONG_CSV,
    "amb_qtd_aprovada%5Fc_012024.csv": "Município;A\nX;20",
    "_qtd 1_012024.csv": "Município;A\nX;300",
    ".qtd:2_012024.csv": "Município;A\nX;4000",
    "_empty_012024.csv": "",
    "header_012024.csv": "a;b\n",
    "notes.csv": "a\nb",
    "OLD_012024.CSV": "a\nb",
    ".notes.crc": "a",
}


@pytest.fixture
def foreign_folder(tmp_path):
    folder = tmp_path / "in"
    (folder / "archive.csv").mkdir(parents=True)
    (folder / "archive.csv" / "qtd_012023.csv").write_text("a\nb")
    for name, text in FILES.items():
        (folder / name).write_bytes(text.encode())
    return folder


@pytest.mark.parametrize("whole_bytes", [1 << 20, 0])
def test_lists_every_file_with_original_name(
    spark, foreign_folder, configure, whole_bytes
):
    configure("spark.sql.files.maxPartitionBytes", "8")
    paths_before = sorted(foreign_folder.rglob("*"))
    header = ["Município", "A"]
    report = inspect_folder(spark, foreign_folder, whole_bytes=whole_bytes)
    contents = [
        ("ready", header, 4, [["W", "1"], ["X;x", "2", "9"], ["Y"]]),
        ("ready", header, 1, [["X", "20"]]),
        ("ready", header, 1, [["X", "300"]]),
        ("ready", header, 1, [["X", "4000"]]),
        ("empty", [], 0, []),
        ("empty", ["a", "b"], 0, []),
        ("undated", ["a"], 1, [["b"]]),
        ("not_csv", ["a"], 1, [["b"]]),
        ("not_csv", ["a"], 0, []),
    ]
    sizes = [(name, len(text.encode())) for name, text in FILES.items()]
    assert_rows(
        report.files, [(*file, *content) for file, content in zip(sizes, contents)]
    )
    assert report.csv_files == 7 and sorted(foreign_folder.rglob("*")) == paths_before


def test_empty_or_missing_folder_returns_no_rows(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "missing"):
        report = inspect_folder(spark, folder)
        assert report.files.isEmpty() and report.csv_files == 0


def test_builds_manifest_and_preview_from_folder(spark, foreign_folder):
    deliveries = read_deliveries(spark, foreign_folder)
    names = sorted(name for name in FILES if name.endswith(".csv"))
    assert_rows(
        file_manifest(deliveries).select("load_order", "file_name"), enumerate(names, 1)
    )
    assert_rows(preview_lines(deliveries, 1).select("fields"), [(["W", "1"],)])
