"""Jobs that build clean tables, dashboard panels and the full report directly from CSV extracts.

Each job takes rows of ``file_name`` and ``csv_text`` and parses them once, so all its results
reflect the same snapshot of the folder. Its tables are published together under ``root``, and a
rerun replaces them all. Read one back with :func:`panelspark.sources.store.read_released`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from panelspark.domain import BASE_YEAR, COMPARED_YEAR, FILE_PREFIX, HEADER_LINE
from panelspark.functions.labels import has_code
from panelspark.operators import categories, cleaning, entities, headlines, series
from panelspark.operators.digest import StagedAggregates, digest
from panelspark.operators.extracts import (
    filter_measure_files,
    repartition_texts,
    build_staged_rows,
)
from panelspark.operators.facts import require_distinct_years
from panelspark.operators.scaling import materialize_wide_rows
from panelspark.sources.folder import read_folder
from panelspark.sources.store import publish_tables


@dataclass(frozen=True)
class Settings:
    """Configuration for the dashboard and report jobs.

    Attributes:
        base_year, compared_year: the two years compared in all growth metrics.
        series_years: the years shown in the dashboard's monthly series; empty means all.
        top_categories, top_entities: the number of entries in each ranking.
        extremes: the number of lowest and of highest growth rates to show.
        months: the divisor for average monthly quantity; defaults to the months with quantities.
        require_code: exclude lines whose label has no code, such as footnotes.
        prefix: the file name prefix of the extracts to read.
    """

    base_year: int = BASE_YEAR
    compared_year: int = COMPARED_YEAR
    series_years: tuple[int, ...] = ()
    top_categories: int = 10
    top_entities: int = 15
    extremes: int = 8
    months: int | None = None
    require_code: bool = False
    prefix: str = FILE_PREFIX

    def __post_init__(self) -> None:
        require_distinct_years(*self.years)

    @property
    def years(self) -> tuple[int, int]:
        """The base year and the comparison year."""
        return self.base_year, self.compared_year


DEFAULTS = Settings()


def _require_extracts(files: DataFrame, prefix: str) -> DataFrame:
    if filter_measure_files(files, prefix).isEmpty():
        raise FileNotFoundError(f"no file is named {prefix}_{{measure}}_*.csv")
    return files


def _build_digest(
    files: DataFrame, settings: Settings, *, with_shape: bool = False
) -> StagedAggregates:
    staged = build_staged_rows(
        repartition_texts(filter_measure_files(files, settings.prefix)),
        every_line=with_shape,
    )
    if settings.require_code:
        # A null period excludes the line from the clean data but keeps it in the raw row count.
        period = when(has_code(col("entity_label")), col("period_label"))
        staged = staged.withColumn("period_label", period)
    return digest(staged)


def clean_files(files: DataFrame, root: str, prefix: str = FILE_PREFIX) -> DataFrame:
    """Publish the cleaned ``totals`` and ``cells`` tables, and return the line totals.

    Files without a label column and lines without a valid period go to the ``quarantine`` table.
    Raises ``FileNotFoundError`` if no file name matches the extract naming pattern.
    """
    staged = build_staged_rows(repartition_texts(filter_measure_files(files, prefix)))
    lines = materialize_wide_rows(cleaning.parse_staged_lines(staged))
    if lines.isEmpty():
        _require_extracts(files, prefix)
    invalid_lines = lines.filter(isnotnull("bad.reason")).select("bad.*")
    reason = when(col("line_no") == HEADER_LINE, "no_label_column").otherwise(
        col("reason")
    )
    tables = {
        "cells": lambda: cleaning.unpivot_typed_lines(lines),
        "totals": lambda: cleaning.get_line_totals(lines),
        "quarantine": lambda: invalid_lines.withColumn("reason", reason),
    }
    return publish_tables(files.sparkSession, root, tables)["totals"]


def refresh_dashboard(
    files: DataFrame, root: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish one table per dashboard panel, and return the KPI cards."""
    aggs = _build_digest(files, settings)
    entity_totals = entities.sum_by_entity(aggs.names)
    category_totals = aggs.categories
    years = settings.years
    monthly = series.filter_years(
        series.monthly_totals(aggs.months), settings.series_years
    )
    panels = {
        "entity_box": lambda: entities.entity_box_stats(entity_totals),
        "entity_percentiles": lambda: entities.entity_percentiles(entity_totals),
        "entity_bands": lambda: entities.entity_bands(entity_totals),
        "top_entities": lambda: entities.top_entities(
            entity_totals, settings.top_entities
        ),
        "top_categories": lambda: categories.top_categories(
            category_totals, settings.top_categories
        ),
        "category_completeness": lambda: categories.category_completeness(
            category_totals, *years
        ),
        "growth_extremes": lambda: categories.growth_extremes(
            categories.compute_complete_category_growth(category_totals, *years),
            settings.extremes,
        ),
        "year_comparison": lambda: series.compare_years(aggs.months, *years),
        "monthly_series": lambda: series.with_peak_flag(monthly),
        "cards": lambda: headlines.compute_kpis(aggs, *years, settings.months),
    }
    return publish_tables(files.sparkSession, root, panels)["cards"]


def write_report(
    files: DataFrame, root: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish all exploratory analysis tables, and return the summary report."""
    aggs = _build_digest(files, settings, with_shape=True)
    entity_totals = entities.sum_by_entity(aggs.names)
    category_totals = aggs.categories
    years = settings.years
    monthly = series.monthly_totals(aggs.months)
    top_categories = categories.top_categories(category_totals, settings.top_categories)
    top_entities = entities.top_entities(entity_totals, settings.top_entities)
    tables = {
        "closing_report": lambda: headlines.closing_report(
            headlines.compute_kpis(aggs, *years),
            category_totals,
            top_categories,
            top_entities,
        ),
        "shape": aggs.shape,
        "entity_percentiles": lambda: entities.entity_percentiles(entity_totals),
        "entity_bands": lambda: entities.entity_bands(entity_totals),
        "top_entities": lambda: top_entities,
        "top_categories": lambda: top_categories,
        "seasonality": lambda: categories.seasonality_index(
            category_totals, settings.top_categories
        ),
        "growth_extremes": lambda: categories.growth_extremes(
            categories.category_growth(category_totals, *years), settings.extremes
        ),
        "annual_totals": lambda: series.annual_totals(aggs.months),
        "monthly_totals": lambda: monthly,
        "monthly_statistics": lambda: series.describe_months(monthly),
    }
    return publish_tables(files.sparkSession, root, tables)["closing_report"]


def clean_folder(
    spark: SparkSession, folder: str, root: str, prefix: str = FILE_PREFIX
) -> DataFrame:
    """Run :func:`clean_files` on a folder of CSV extracts."""
    return clean_files(read_folder(spark, folder), root, prefix)


def dashboard_from_folder(
    spark: SparkSession, folder: str, root: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run :func:`refresh_dashboard` on a folder of CSV extracts.

    Raises ``FileNotFoundError`` if there are no extracts, rather than reporting zeros.
    """
    files = _require_extracts(read_folder(spark, folder), settings.prefix)
    return refresh_dashboard(files, root, settings)


def report_from_folder(
    spark: SparkSession, folder: str, root: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run :func:`write_report` on a folder of CSV extracts.

    Raises ``FileNotFoundError`` if there are no extracts, rather than reporting zeros.
    """
    files = _require_extracts(read_folder(spark, folder), settings.prefix)
    return write_report(files, root, settings)
