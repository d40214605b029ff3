"""Queries for data cleaning, the dashboard and the exploratory report."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import SPAN_MONTHS
from panelspark.jobs import analysis
from panelspark.operators import cleaning, headlines
from panelspark.operators.digest import digest
from panelspark.plans import inputs
from panelspark.sources.store import publish_tables
from panelspark.sources.workspace import resolve_output_folder

FULL_SPAN_SETTINGS = analysis.Settings(months=SPAN_MONTHS)


def clean_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the current extracts into tables of line totals and cells, and return the totals.

    The result has one row per non-footer line with a valid period, with both the supplied
    ``total`` and the computed ``cell_sum``.
    """
    return analysis.clean_files(
        inputs.current_files(spark, data_dir), resolve_output_folder(spark, output)
    )


def unpivot_wide_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpivot staged lines to one typed row per cell, quarantining invalid periods and measures.

    A cell without a numeric value is null in ``value_or_null``, used for storage, and 0 in
    ``value_or_zero``, used for analysis.
    """
    staged = inputs.staged_lines(spark, data_dir)
    tables = {"quarantine": lambda: cleaning.get_invalid_rows(staged)}
    publish_tables(spark, resolve_output_folder(spark, output), tables)
    return cleaning.unpivot_cells(staged)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: analysis.Settings = FULL_SPAN_SETTINGS,
) -> DataFrame:
    """Rebuild every dashboard panel from the current extracts, and return the KPIs.

    The result is one row: both totals, quantity per month, amount per procedure, distinct names,
    the share of inactive lines and yearly growth.
    """
    files = inputs.current_files(spark, data_dir)
    return analysis.refresh_dashboard(
        files, resolve_output_folder(spark, output), settings
    )


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: analysis.Settings = FULL_SPAN_SETTINGS,
) -> DataFrame:
    """Run the full exploratory analysis on the current extracts, and return the summary report.

    The report is one row. The top category's share is relative to the ranked categories, while the
    top entity's share is relative to the grand total.
    """
    files = inputs.current_files(spark, data_dir)
    return analysis.write_report(files, resolve_output_folder(spark, output), settings)


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per dashboard KPI from the staged lines, with numeric and formatted values."""
    aggregates = digest(inputs.staged_lines(spark, data_dir), by_category=False)
    return headlines.format_kpis(headlines.compute_kpis(aggregates))
