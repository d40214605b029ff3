"""End-to-end tests that run the CLI commands in sequence, as a user would."""

import inspect
from pathlib import Path

from panelspark.cli import main
from panelspark.plans import catalog, categories
from panelspark.sources.store import read_released
from tests.compare import assert_rows, collect_rows


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_list_describes_every_query(capsys):
    run("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(catalog.queries())


def test_documentation_describes_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in catalog.queries().items():
        assert f"### {name}\n\n{inspect.getdoc(query).replace('``', '`')}\n" in text


def test_query_accepts_parameters_and_saves_result(spark, sample_dir, tmp_path):
    query_args = ["--set", "count=2", "years=2025,2024"]
    run(
        "query",
        "growth_extremes",
        sample_dir,
        *query_args,
        "--save",
        tmp_path / "result",
    )
    expected = collect_rows(
        categories.growth_extremes(spark, sample_dir, (2025, 2024), 2)
    )
    assert len(expected) == 4
    assert_rows(spark.read.parquet(str(tmp_path / "result")), expected)


def test_pipeline_runs_end_to_end_with_custom_prefix(spark, odd_dir, tmp_path):
    extracts_dir = tmp_path / "extracts"
    prefix_args = ["--prefix", "own"]
    run("extract", odd_dir, extracts_dir, "--last-month", "2024-02", *prefix_args)
    initial_files = set(extracts_dir.glob("own_*.csv"))
    run("extract-and-load", odd_dir, extracts_dir, tmp_path / "facts", *prefix_args)
    assert set() < initial_files < set(extracts_dir.glob("own_*.csv"))
    run("clean", extracts_dir, tmp_path / "clean", *prefix_args)
    run("report", extracts_dir, tmp_path / "report", *prefix_args)
    assert (
        read_released(spark, tmp_path / "report", "closing_report").first().qty_total
        > 0
    )
