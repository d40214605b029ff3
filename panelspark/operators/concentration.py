"""Production concentration across entities: ranks, cumulative shares and inequality metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from panelspark.domain import BASE_YEAR, COMPARED_YEAR, VOLUME_BANDS
from panelspark.functions.numbers import percent, ratio
from panelspark.operators.entities import Bands, band_number
from panelspark.operators.facts import sum_by, sum_comparison_years
from panelspark.operators.ordering import with_row_numbers

_MARKET_KEYS = ["ref_year", "category"]


def _rank_entities(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank entities with a positive total by descending quantity, partitioned by ``keys``."""
    sums = sum_by(facts, *keys, "entity_code").drop("amount").filter(col("qty") > 0)
    return with_row_numbers(sums, [desc("qty"), "entity_code"], keys=keys, sums=["qty"])


def compute_entity_pareto(facts: DataFrame) -> DataFrame:
    """Rank active entities by quantity, with their individual and cumulative shares."""
    total = col("group_qty")
    return _rank_entities(facts, []).select(
        "entity_code",
        col("position").alias("rank_no"),
        "qty",
        col("running_qty").alias("cumulative_qty"),
        percent(col("qty"), total).alias("pct"),
        percent(col("running_qty"), total).alias("cumulative_pct"),
    )


def get_top_entities_per_category(facts: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the top entities per year and category, with their previous year's rank.

    The previous rank is included even if it was outside the top ``top_n``.
    """
    ranked = _rank_entities(facts, _MARKET_KEYS)
    rank = col("position").cast("int")
    previous_ranks = ranked.select(
        (col("ref_year") + 1).alias("ref_year"),
        "category",
        "entity_code",
        rank.alias("previous_rank"),
    )
    top_ranked = ranked.filter(col("position") <= top_n)
    return top_ranked.join(
        previous_ranks, [*_MARKET_KEYS, "entity_code"], "left"
    ).select(
        *_MARKET_KEYS,
        rank.alias("rank_no"),
        "entity_code",
        "qty",
        percent(col("qty"), col("group_qty")).alias("pct"),
        "previous_rank",
    )


def category_concentration(facts: DataFrame) -> DataFrame:
    """Compute the top entity's share, the Herfindahl and Gini indexes, and the minimum number of
    entities that account for half of the quantity, per year and category."""
    qty, total = col("qty"), col("group_qty")
    share = percent(qty, total)
    # In the sum of pairwise differences, each quantity is added once per lower-ranked entity and
    # subtracted once per higher-ranked entity, so weighting by rank avoids a self-join.
    rank_weight = col("group_rows") + 1 - 2 * col("position")
    pairwise_diff_sum = F.sum(qty.cast("decimal(20,0)") * rank_weight)
    return (
        _rank_entities(facts, _MARKET_KEYS)
        .groupBy(*_MARKET_KEYS)
        .agg(
            count("*").alias("entities"),
            F.sum(qty).alias("qty"),
            F.max(share).alias("top_pct"),
            F.sum(share * share).alias("hhi"),
            (ratio(pairwise_diff_sum, F.sum(qty)) / count("*")).alias("gini"),
            count_if((col("running_qty") - qty) * 2 < total).alias("entities_for_half"),
        )
    )


def band_migration(
    facts: DataFrame,
    base_year: int = BASE_YEAR,
    compared_year: int = COMPARED_YEAR,
    bands: Bands = VOLUME_BANDS,
) -> DataFrame:
    """Count the entities in each volume band transition between two years."""
    transitions = (
        sum_comparison_years(facts, ["entity_code"], base_year, compared_year)
        .groupBy(
            band_number(col("base_qty"), bands).alias("base_band"),
            band_number(col("comp_qty"), bands).alias("comp_band"),
        )
        .agg(count("*").alias("entities"))
    )
    base_band_total = F.sum("entities").over(Window.partitionBy("base_band"))
    return transitions.withColumn("pct", percent(col("entities"), base_band_total))
