"""Rankings, growth and seasonality of the procedure categories."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import COMPARISON
from panelspark.operators import categories
from panelspark.plans import inputs


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity and amount by category, overall and per year, with zeros for inactive years."""
    return categories.compute_category_totals(inputs.detail_facts(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top categories by quantity and their shares of that subset, overall and per year."""
    return categories.top_categories(inputs.detail_facts(spark, data_dir), count)


def category_growth(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = COMPARISON
) -> DataFrame:
    """Compute each category's change in quantity from the base year to the compared year.

    Categories with no quantity in the base year are excluded, as their growth is undefined. Rank 1
    is the lowest growth.
    """
    return categories.category_growth(inputs.detail_facts(spark, data_dir), *years)


def category_completeness(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = COMPARISON
) -> DataFrame:
    """Return each category's active months and whether it is eligible for the growth ranking.

    A month is active if the category's nationwide quantity is above 0. A category is complete if
    all twelve months are active in both years.
    """
    return categories.category_completeness(
        inputs.detail_facts(spark, data_dir), *years
    )


def complete_category_growth(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = COMPARISON
) -> DataFrame:
    """Return the growth ranking of the categories that were active in every month of both years."""
    return categories.compute_complete_category_growth(
        inputs.detail_facts(spark, data_dir), *years
    )


def growth_extremes(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, int] = COMPARISON,
    count: int = 8,
) -> DataFrame:
    """Return the categories with the lowest and highest growth among those active in every month.

    ``side`` is ``low`` or ``high``; in a short ranking a category can appear on both sides.
    """
    return categories.growth_extremes(
        complete_category_growth(spark, data_dir, years), count
    )


def period_category_matrix(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Pivot quantities to one row per month and one column per top category.

    The columns are named by rank, and ``categories`` lists the category for each rank.
    """
    return categories.build_period_category_matrix(
        inputs.detail_facts(spark, data_dir), count
    )


def seasonality_index(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Compute each top category's monthly quantity relative to its monthly average.

    An index of 1 is an average month. Months in which the category is inactive count as 0.
    """
    return categories.seasonality_index(inputs.detail_facts(spark, data_dir), count)
