"""Approximate aggregations with known error, using sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from panelspark.domain import PERCENTILES
from panelspark.operators.facts import MONTH_KEYS
from panelspark.operators.scaling import top_per_group


def build_active_entity_sketches(facts: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of the active entities (``qty > 0``) per category and month.

    The default precision uses at most 16 kB per sketch, for a standard error of 0.8 percent.
    """
    sketch = hll_sketch_agg(xxhash64("entity_code"), precision)
    return (
        facts.filter(col("qty") > 0)
        .groupBy("category", *MONTH_KEYS)
        .agg(sketch.alias("sketch"))
    )


def estimate_active_entities(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active entities per month, per year and overall from monthly sketches."""
    group_cols = ["category", *MONTH_KEYS]
    grain = (
        when(grouping("ref_year") == 1, "all")
        .when(grouping("ref_month") == 1, "year")
        .otherwise("month")
    )
    merged = sketches.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        grain.alias("grain"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active_entities"),
    )
    return merged.select("category", "grain", *MONTH_KEYS, "active_entities")


def estimate_cell_percentiles(
    facts: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of each category's positive cells, within ``1 / accuracy`` rank error."""
    estimates = percentile_approx(
        "qty", [percentile / 100 for percentile in percentiles], accuracy
    )
    category_stats = (
        facts.filter(col("qty") > 0)
        .groupBy("category")
        .agg(F.count("*").alias("fact_rows"), estimates.alias("estimates"))
    )
    percentile_entries = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    exploded = category_stats.select(
        "category", "fact_rows", percentile_entries.alias("pctl", "qty")
    )
    return exploded.select("category", "pctl", "fact_rows", "qty")


def find_heavy_hitters(facts: DataFrame, count: int = 5) -> DataFrame:
    """Return each category's top entities. The sums are exact, as a sketch would be no cheaper.

    Tasks pre-aggregate before the shuffle, and each emits only its local top rows.
    """
    active_facts = facts.filter(col("qty") > 0)
    entity_totals = active_facts.groupBy("category", "entity_code").agg(
        F.sum("qty").alias("est_qty")
    )
    category_totals = entity_totals.groupBy("category").agg(
        F.sum("est_qty").alias("category_qty")
    )
    top_entities = top_per_group(
        entity_totals, ["category"], [desc("est_qty"), "entity_code"], count
    )
    return top_entities.select("category", "rank_no", "entity_code", "est_qty").join(
        category_totals, "category"
    )
