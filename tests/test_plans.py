"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from panelspark.operators import extracts, scaling
from panelspark.operators.loading import STRICT_RULES, fact_rows
from panelspark.plans import catalog, inputs
from panelspark.sources.tables import read_table
from tests.compare import physical_plan, recorded_plans, collect_rows


def scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    "name, columns",
    [
        ("monthly_totals", "period_label measure_name entity_label raw_total"),
        ("top_categories", "ref_year ref_month entity_name category qty"),
        ("pending_extracts", "area_code file_name"),
        ("load_audit", "period_label source_file"),
    ],
)
def test_unused_columns_are_pruned(spark, odd_dir, name, columns):
    plan = physical_plan(catalog.queries()[name](spark, odd_dir))
    assert scanned_columns(plan) == set(columns.split())


@pytest.mark.parametrize(
    "name", ["category_growth", "band_migration", "price_volume_split"]
)
def test_year_filter_is_pushed_down(spark, odd_dir, name):
    plan = physical_plan(catalog.queries()[name](spark, odd_dir))
    assert re.search(r"PushedFilters: .*In\(ref_year, \[2024,2025\]\)", plan)


@pytest.mark.parametrize(
    "name", ["seasonality_index", "growth_extremes", "union_column_profile"]
)
def test_input_is_scanned_once(spark, odd_dir, name):
    assert (
        physical_plan(catalog.queries()[name](spark, odd_dir)).count("ReadSchema") == 1
    )


def test_file_parsing_uses_no_shuffle_or_python_udf(spark, odd_dir):
    files = read_table(spark, odd_dir, "extract_files")
    for df in (
        fact_rows(files, STRICT_RULES),
        extracts.build_staged_rows(extracts.filter_measure_files(files)),
    ):
        assert not re.search("Exchange|Python", physical_plan(df))


@pytest.fixture
def large_input(monkeypatch):
    """Force small test tables through the large-input code paths."""
    monkeypatch.setattr(scaling, "TASK_BYTES", 0)


def count_shuffles_with_column(column: str, plans: list[str]) -> int:
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    return sum(f"{column}#" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    "name, shuffles",
    [("clean_extracts", 0), ("dashboard_refresh", 0), ("analysis_report", 0)],
)
def test_csv_text_is_scanned_once_and_not_shuffled(
    spark, odd_dir, large_input, name, shuffles
):
    with recorded_plans() as plans:
        catalog.queries()[name](spark, odd_dir)
    assert count_shuffles_with_column("csv_text", plans) == shuffles
    assert len(re.findall("ReadSchema: .*csv_text", "".join(plans))) == 1


def test_extraction_does_not_shuffle_pages_or_payloads(spark, odd_dir, large_input):
    with recorded_plans() as plans:
        plans.append(physical_plan(catalog.queries()["extract_run"](spark, odd_dir)))
    assert [
        count_shuffles_with_column(column, plans)
        for column in ("html", "payload", "csv_text")
    ] == [0, 0, 0]


def test_large_file_chunks_span_multiple_partitions(spark, large_input):
    rows = [("big.csv", "h\n" + "1\n" * 600), ("small.csv", "h\n1")]
    files = spark.createDataFrame(rows, "file_name string, csv_text string").coalesce(1)
    chunks = extracts.repartition_texts(
        extracts.split_large_files(files, whole_bytes=100, piece_lines=10)
    )
    partition_ids = [
        pid for (pid,) in collect_rows(chunks.select(spark_partition_id()))
    ]
    assert (
        len(partition_ids) == 61
        and len(set(partition_ids)) > 1
        and partition_ids.count(0) == 2
    )


def test_headline_figures_do_not_scan_cells(spark, odd_dir):
    with recorded_plans() as plans:
        catalog.queries()["headline_figures"](spark, odd_dir)
    columns = scanned_columns("".join(plans))
    assert columns == {"period_label", "measure_name", "entity_label", "raw_total"}


def test_ranking_view_is_not_materialized_when_defined(spark, odd_dir):
    with recorded_plans() as plans:
        ranking = catalog.queries()["view_entity_ranking"](spark, odd_dir)
    assert not plans and "row_number" not in physical_plan(ranking)
