"""Tests that streaming results are independent of arrival order, batching and restarts."""

import re
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from panelspark.plans import streams
from panelspark.sources.store import Table
from panelspark.sources.tables import stream_table
from panelspark.streaming import sink
from panelspark.streaming.deliveries import summarize_loaded_files, start_loading
from panelspark.streaming.lines import start_unique_lines
from panelspark.streaming.summaries import start_load_activity
from tests import odd_tables
from tests.compare import assert_rows, physical_plan, collect_rows, read_table_rows
from tests.stops import crash_at_commit

STREAMS = [
    (streams.stream_load_extracts, "extract_files"),
    (streams.stream_extract_status, "result_pages"),
    (streams.stream_monthly_series, "production"),
    (streams.stream_load_activity, "production"),
    (streams.stream_pair_measures, "wide_rows"),
    (streams.stream_dedup_rows, "wide_rows"),
]


@pytest.mark.parametrize("query, source", STREAMS)
def test_unordered_batches_with_restarts_match_one_batch(
    spark, odd_dir, tmp_path, query, source
):
    rows = [tuple(row.values()) for row in read_table_rows(odd_dir, source)]
    Random(7).shuffle(rows)
    output = tmp_path / "output"

    def write_input_file(part: int):
        path = tmp_path / f"{source}.parquet" / f"{part}.parquet"
        odd_tables.write_table(path, source, rows[part::3])

    write_input_file(0)
    query(spark, tmp_path, output)
    # Simulate a crash between the table commit and Spark's checkpoint commit to replay the batch.
    for commit_file in next(output.rglob("_checkpoint/commits")).iterdir():
        commit_file.unlink()
    write_input_file(1)
    with crash_at_commit(1), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        query(spark, tmp_path, output)
    write_input_file(2)
    assert_rows(query(spark, tmp_path, output), collect_rows(query(spark, odd_dir)))


def test_running_stream_compacts_sink_table(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "COMPACT_ABOVE", 2)
    rows = [tuple(row.values()) for row in read_table_rows(odd_dir, "production")]
    for part in range(4):
        path = tmp_path / "production.parquet" / f"{part}.parquet"
        odd_tables.write_table(path, "production", rows[part::4])
    file_per_batch_stream = stream_table(
        spark, tmp_path, "production", bytes_per_batch=1
    )
    query = start_load_activity(
        file_per_batch_stream, tmp_path / "days", interval="0 seconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    table = Table(spark, tmp_path / "days")
    expected = streams.stream_load_activity(spark, odd_dir)
    assert (table.mark("stream_batch"), table.batch_count()) == (3, 2)
    assert_rows(table.read().select(*expected.columns), collect_rows(expected))


@pytest.fixture
def history_read(monkeypatch):
    """Compact early and record how many stored rows each batch reads after partition pruning."""
    row_counts = []
    prune_partitions = sink.in_months_of

    def prune_and_count(existing_df, batch_df):
        pruned = prune_partitions(existing_df, batch_df)
        row_counts.append(pruned.count())
        assert not row_counts[-1] or re.search(
            "PartitionFilters: .*ref_month", physical_plan(pruned)
        )
        return pruned

    monkeypatch.setattr(sink, "COMPACT_ABOVE", 2)
    for module in ("sink", "lines"):
        monkeypatch.setattr(
            f"panelspark.streaming.{module}.in_months_of", prune_and_count
        )
    return row_counts


def stream_one_row_per_batch(spark, folder, source: str, rows: list[tuple]):
    for part, row in enumerate(rows):
        odd_tables.write_table(
            folder / f"{source}.parquet" / f"{part}.parquet", source, [row]
        )
    return stream_table(spark, folder, source, bytes_per_batch=1)


def test_single_row_batches_prune_partitions_and_are_compacted(
    spark, tmp_path, history_read
):
    rows = [
        ("f", n, f"0{n % 4 + 1}/2024", "m", "X", [], "1", odd_tables.START_TIME)
        for n in range(8)
    ]
    stream = stream_one_row_per_batch(spark, tmp_path, "wide_rows", [*rows, rows[0]])
    start_unique_lines(stream, tmp_path / "lines").awaitTermination()
    table = Table(spark, tmp_path / "lines")
    assert (
        table.read().count() == 8
        and table.batch_count() <= 2
        and max(history_read) <= 2
    )
