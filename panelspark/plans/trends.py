"""Trend analysis and forecasts for entities."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import COMPARISON
from panelspark.operators import forecasts, geography, trends
from panelspark.plans import inputs
from panelspark.sources.tables import read_table

# Last month of training data; the final three months are held out for evaluation.
TRAINING_CUTOFF = date(2025, 10, 1)


def entity_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled series per entity, with monthly and yearly change and running totals.

    A month without rows has a quantity of 0 and ``reported`` set to false.
    """
    return trends.compute_monthly_trend(inputs.coded_facts(spark, data_dir))


def entity_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each entity's monthly series to separate sustained change from noise.

    ``slope`` is per month, ``intercept`` is the fitted value for the first month of the range, and
    ``r2`` is the share of variance explained. An entity needs at least three months of data.
    """
    return trends.fit_linear_trend(inputs.coded_facts(spark, data_dir))


def zero_production_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with consecutive months of zero production, a sign of under-reporting.

    Returns one row per streak of at least two months. A month in which the entity is not listed
    ends the streak.
    """
    return trends.find_zero_streaks(inputs.line_totals(spark, data_dir))


def declining_services(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = COMPARISON
) -> DataFrame:
    """Find entities whose volume in a category fell between two years, to detect access problems.

    ``loss_pct`` is the entity's share of the category's total losses, and ``category_fell``
    indicates a net decline in the category after gains elsewhere.
    """
    return trends.find_declining_services(inputs.coded_facts(spark, data_dir), *years)


def price_volume_split(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = COMPARISON
) -> DataFrame:
    """Decompose each entity's change in amount into volume and price effects.

    The product of the two indexes equals the ratio of the amounts. Only categories with both
    measures in both years are compared.
    """
    return trends.price_volume_split(inputs.coded_facts(spark, data_dir), *years)


def year_end_dip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the December-January dip and the peak per area and category, for capacity planning.

    ``season_ratio`` is the December and January mean divided by the mean of the other months.
    """
    municipalities = read_table(spark, data_dir, "municipalities")
    return geography.year_end_dip(inputs.coded_facts(spark, data_dir), municipalities)


def demand_forecast(
    spark: SparkSession, data_dir: str, last_known: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast quantity per entity and category for the next three months, with a naive baseline.

    Data after ``last_known`` is excluded from training, so ``actual_qty`` can be used to evaluate
    the forecast.
    """
    return forecasts.demand_forecast(inputs.coded_facts(spark, data_dir), last_known)


def estimate_pending_amounts(
    spark: SparkSession, data_dir: str, last_known: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate amounts from quantities for months whose amount files have not arrived yet.

    ``est_amount`` uses the entity's historical prices, and ``baseline_amount`` uses category-wide
    historical prices.
    """
    return forecasts.estimate_amounts(inputs.coded_facts(spark, data_dir), last_known)
