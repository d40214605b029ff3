"""Approximate aggregations over large tables, plus entity similarity and clustering."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import profiles, sketches
from panelspark.plans import inputs
from panelspark.sources.store import Table
from panelspark.sources.workspace import resolve_output_folder


def approx_active_entities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct active entities per category from persisted monthly sketches.

    ``grain`` is ``month``, ``year`` or ``all``. The standard error is under 1 percent.
    """
    sketch_table = Table(spark, resolve_output_folder(spark, output))
    sketch_table.overwrite(
        sketches.build_active_entity_sketches(inputs.coded_facts(spark, data_dir))
    )
    return sketches.estimate_active_entities(sketch_table.read())


def approx_cell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the monthly quantities reported by entities in each category.

    The rank error is at most 0.1 percent of the category's ``fact_rows``.
    """
    return sketches.estimate_cell_percentiles(inputs.detail_facts(spark, data_dir))


def approx_heavy_entities(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find the top entities by quantity per category, for quick exploration of a large table.

    ``est_qty`` is the entity total and ``category_qty`` is the category total.
    """
    return sketches.find_heavy_hitters(inputs.coded_facts(spark, data_dir), count)


def similar_entities(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each entity's nearest neighbors by category mix, for like-for-like comparisons.

    ``similarity`` is the cosine similarity of the two entities' per-category quantities, so it is
    independent of entity size.
    """
    return profiles.find_similar_entities(inputs.coded_facts(spark, data_dir), count)


def entity_mix_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, clusters: int = 6
) -> DataFrame:
    """Cluster entities into service profiles, and write each profile's size and mean shares.

    ``distance`` is measured from the entity's category shares to its cluster centroid.
    """
    clustering = profiles.cluster_by_category_mix(
        inputs.coded_facts(spark, data_dir), clusters
    )
    Table(spark, resolve_output_folder(spark, output)).overwrite(clustering.profiles)
    return clustering.members
