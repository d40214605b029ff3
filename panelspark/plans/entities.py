"""Distribution of production across entities."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import COMPARISON
from panelspark.operators import concentration, entities, geography
from panelspark.plans import inputs
from panelspark.sources.tables import read_table
from panelspark.sources.workspace import materialize


def _sums_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.sum_by_entity(inputs.line_totals(spark, data_dir))


def entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity by entity name, overall and per year.

    ``scope`` is ``all`` or a year. Entities that share a name are merged, and lines without a name
    are excluded.
    """
    return entities.filter_named_entities(_sums_by_name(spark, data_dir))


def top_entities(spark: SparkSession, data_dir: str, count: int = 15) -> DataFrame:
    """Return the top entity names by quantity with their shares, overall and per year.

    ``pct`` is relative to the scope's grand total, including lines without a name.
    """
    return entities.top_entities(materialize(_sums_by_name(spark, data_dir)), count)


def entity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entity names in each volume band, overall and per year.

    Upper bounds are inclusive. Names without production belong to no band but count toward the
    denominator of ``pct``.
    """
    return entities.entity_bands(_sums_by_name(spark, data_dir))


def entity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of active entities' quantities, overall and per year."""
    return entities.entity_percentiles(materialize(_sums_by_name(spark, data_dir)))


def entity_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of active entities' quantities, overall and per year.

    The whiskers are the most extreme totals within 1.5 interquartile ranges of the box.
    """
    return entities.entity_box_stats(materialize(_sums_by_name(spark, data_dir)))


def entity_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all active entities with their cumulative share of production, for Pareto analysis."""
    return concentration.compute_entity_pareto(inputs.coded_facts(spark, data_dir))


def top_entities_per_category(
    spark: SparkSession, data_dir: str, count: int = 15
) -> DataFrame:
    """Return the top entities per category and year, with their rank in the previous year."""
    return concentration.get_top_entities_per_category(
        inputs.coded_facts(spark, data_dir), count
    )


def category_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each category's yearly production is across entities.

    ``hhi`` is the Herfindahl index, 10,000 for a single entity; ``gini`` is 0 when all entities are
    equal; ``entities_for_half`` is the fewest entities that account for half of the quantity.
    """
    return concentration.category_concentration(inputs.coded_facts(spark, data_dir))


def band_migration(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = COMPARISON
) -> DataFrame:
    """Compute entity transitions between volume bands from the base year to the compared year.

    Band 0 means no production. ``pct`` is relative to the entities that started in the same band.
    """
    return concentration.band_migration(inputs.coded_facts(spark, data_dir), *years)


def per_capita_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's yearly production per capita, using its latest known population.

    The estimate used is the latest revision for the most recent year up to and including the
    production year.
    """
    population = read_table(spark, data_dir, "population")
    return geography.per_capita_coverage(
        inputs.coded_facts(spark, data_dir), population
    )


def geographic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly production by area, with state and national subtotals.

    Areas or states missing from the lookup tables are shown as ``?``, so that no rows are dropped.
    """
    return geography.geographic_rollup(
        inputs.detail_facts(spark, data_dir),
        read_table(spark, data_dir, "municipalities"),
        read_table(spark, data_dir, "areas"),
    )
