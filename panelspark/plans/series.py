"""Nationwide monthly and annual time series, built from publisher-supplied totals."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import COMPARISON, MEASURES
from panelspark.operators import series
from panelspark.plans import inputs


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity and amount for each month that has both measures."""
    return series.monthly_totals(inputs.line_totals(spark, data_dir))


def distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months and years available for reporting, and flag complete years."""
    return series.distinct_periods(inputs.line_totals(spark, data_dir))


def monthly_series_table(
    spark: SparkSession,
    data_dir: str,
    years: Collection[int] = (2025, 2026),
    measures: Collection[str] = MEASURES,
) -> DataFrame:
    """Return the monthly totals for ``years`` (all years if empty), formatted for display."""
    return series.build_series_table(monthly_totals(spark, data_dir), years, measures)


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month with the highest quantity, overall and per year."""
    return series.find_peak_months(monthly_totals(spark, data_dir))


def describe_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics (mean, spread and quartiles) of the monthly quantities."""
    return series.describe_months(monthly_totals(spark, data_dir))


def annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity and amount per year, and flag the years complete enough to compare."""
    return series.annual_totals(inputs.line_totals(spark, data_dir))


def compare_years(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = COMPARISON
) -> DataFrame:
    """The change of both measures between two different years."""
    return series.compare_years(inputs.line_totals(spark, data_dir), *years)
