"""Test extraction from saved pages against a reference built on the standard library HTML parser."""

import itertools
import json
from datetime import date
from pathlib import Path

import pytest

from panelspark.domain import MEASURES
from panelspark.jobs import extraction as job
from panelspark.plans import catalog, extraction, streams
from panelspark.sources.store import get_latest_release_path
from tests import odd_tables
from tests.brute_force import Page, pages_by_request, trim
from tests.compare import assert_rows, read_table_rows


def expected_run_rows(data_dir: str) -> list[tuple]:
    existing_files = {
        file["file_name"] for file in read_table_rows(data_dir, "extract_files")
    }
    request_pages = pages_by_request(read_table_rows(data_dir, "result_pages"))
    areas = [area["area_code"] for area in read_table_rows(data_dir, "areas")]
    rows = []
    for area, (year, month), measure in itertools.product(
        areas, odd_tables.MONTHS, MEASURES
    ):
        file_name = f"amb_{measure}_{area}_{month:02d}{year}.csv"
        attempts = [
            page for _, page in request_pages[area, date(year, month, 1), measure][:3]
        ]
        valid_pages = [page for page in attempts if not page.reason()]
        if file_name in existing_files:
            rows.append((file_name, "skipped", 0, None, None))
        elif valid_pages:
            header, *lines = valid_pages[0].payload()[1].split("\n")
            prefixed_lines = [f"{month:02d}/{year};{measure};{line}" for line in lines]
            text = "\n".join([f"\ufeffperiodo;conteudo;{header}", *prefixed_lines])
            rows.append(
                (
                    file_name,
                    "saved",
                    attempts.index(valid_pages[0]) + 1,
                    len(lines),
                    text,
                )
            )
        else:
            rows.append((file_name, "failed", len(attempts), None, None))
    return rows


def read_released_json(spark, root: Path) -> list[dict]:
    part_files = Path(get_latest_release_path(spark, root)).glob("*.json")
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def test_page_payloads(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "result_pages"):
        page = Page(row["html"])
        method, payload = page.payload()
        line_count = None if payload is None else payload.count("\n") + 1
        expected.append((row["page_id"], method, payload, line_count, page.reason()))
    assert_rows(extraction.page_payloads(spark, data_dir), expected)


def test_page_largest_table(spark, data_dir):
    expected = [
        (page["page_id"], row_no, *row)
        for page in read_table_rows(data_dir, "result_pages")
        for row_no, row in enumerate(Page(page["html"]).largest_table(), 1)
    ]
    assert_rows(extraction.page_largest_table(spark, data_dir), expected)


def test_failures_are_returned_and_written(spark, data_dir, tmp_path):
    expected = []
    for request, pages in pages_by_request(
        read_table_rows(data_dir, "result_pages")
    ).items():
        if all(page.reason() for _, page in pages[:3]):
            page_id, last_page = pages[:3][-1]
            excerpt = (
                None if last_page.has_content() else trim(last_page.root.text())[:300]
            )
            expected.append(
                (*request, len(pages[:3]), page_id, last_page.reason(), excerpt)
            )
    assert_rows(extraction.extract_failures(spark, data_dir, tmp_path), expected)
    records = read_released_json(spark, tmp_path)
    assert len(records) == len(expected)
    assert all(
        record["request_label"].endswith("]") and record["reason"] for record in records
    )


def test_stream_extract_status(spark, data_dir):
    expected = []
    for request, pages in pages_by_request(
        read_table_rows(data_dir, "result_pages")
    ).items():
        successes = [
            (page_id, attempt)
            for attempt, (page_id, page) in enumerate(pages[:3], 1)
            if not page.reason()
        ]
        status = "saved" if successes else "retrying" if len(pages) < 3 else "failed"
        expected.append(
            (*request, len(pages), status, *(successes or [(None, None)])[0])
        )
    assert_rows(streams.stream_extract_status(spark, data_dir), expected)


def test_run_saves_missing_extracts_and_is_idempotent(spark, data_dir, tmp_path):
    expected = expected_run_rows(data_dir)
    assert_rows(extraction.extract_run(spark, data_dir, tmp_path), expected)
    expected_contents = sorted(text.encode() for *_, text in expected if text)
    assert (
        sorted(path.read_bytes() for path in tmp_path.glob("*.csv"))
        == expected_contents
    )
    failures = read_released_json(spark, tmp_path / job.FAILURES_DIR)
    assert len(failures) == sum(row[1] == "failed" for row in expected)

    expected_rerun = [
        (row[0], "skipped", 0, None, None) if row[1] == "saved" else row
        for row in expected
    ]
    assert_rows(extraction.extract_run(spark, data_dir, tmp_path), expected_rerun)


def test_run_respects_month_range_and_ignores_partial_files(spark, odd_dir, tmp_path):
    file_name, *_, text = next(
        row for row in expected_run_rows(odd_dir) if row[1] == "saved"
    )
    (tmp_path / "_drafts").mkdir()
    (tmp_path / "_drafts" / file_name).write_text("half a file")
    month = date(int(file_name[-8:-4]), int(file_name[-10:-8]), 1)
    result_df = extraction.extract_run(spark, odd_dir, tmp_path, month, month)
    assert result_df.count() == len(odd_tables.AREAS) * len(MEASURES)
    assert (tmp_path / file_name).read_bytes() == text.encode()
