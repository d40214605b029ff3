"""Entity rankings and distributions, overall and per year, based on the source line totals."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    when,
    year,
)

from panelspark.domain import PERCENTILES, QUANTITY, SUM_TYPE, VOLUME_BANDS
from panelspark.functions.numbers import percent
from panelspark.functions.text import truncate_label
from panelspark.operators.quantiles import QUARTILES, exact_quantiles, tukey_fences
from panelspark.operators.scaling import top_per_group
from panelspark.operators.series import explode_scopes

Bands = Sequence[tuple[int, str]]


def sum_by_entity(
    totals: DataFrame, key: str = "entity_name", measure: str = QUANTITY
) -> DataFrame:
    """Sum one measure as ``qty`` per ``scope`` and ``entity_name``, for this module's operators.

    Entities that share a name are merged; pass ``key="entity_code"`` to identify them by code.
    Lines without a name are summed under a null name, because grand totals include them.
    """
    lines = totals.filter(col("measure_name") == measure).select(
        year("period_start").alias("year"), col(key).alias("name"), "total"
    )
    name = when(col("name") != "", col("name")).alias("entity_name")
    scoped = lines.select(explode_scopes(col("year")), name, "total")
    return scoped.groupBy("scope", "entity_name").agg(
        F.sum("total").cast(SUM_TYPE).alias("qty")
    )


def filter_named_entities(sums: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``entity_name``."""
    return sums.filter(col("entity_name").isNotNull())


def top_entities(sums: DataFrame, top_n: int = 15, name_length: int = 30) -> DataFrame:
    """Return the top entities per scope, with their share of the scope's grand total."""
    top_ranked = top_per_group(
        filter_named_entities(sums), ["scope"], [desc("qty"), "entity_name"], top_n
    )
    grand_totals = sums.groupBy("scope").agg(F.sum("qty").alias("grand_total"))
    return top_ranked.join(grand_totals, "scope").select(
        "scope",
        "rank_no",
        "entity_name",
        truncate_label(col("entity_name"), 1, name_length).alias("short_name"),
        "qty",
        percent(col("qty"), col("grand_total")).alias("pct"),
    )


def band_number(qty: Column, bands: Bands = VOLUME_BANDS) -> Column:
    """Return the number of band thresholds that ``qty`` exceeds; 0 is below the first band."""
    return reduce(add, ((qty > threshold).cast("int") for threshold, _ in bands))


def entity_bands(sums: DataFrame, bands: Bands = VOLUME_BANDS) -> DataFrame:
    """Count entities per scope and band, including empty bands.

    The ``pct`` denominator includes inactive entities.
    """
    band = when(isnotnull("entity_name"), band_number(col("qty"), bands))
    band_structs = (
        struct(
            lit(band_no).alias("band_no"),
            lit(label).alias("band"),
            count_if(col("band_no") == band_no).alias("entities"),
        )
        for band_no, (_, label) in enumerate(bands, 1)
    )
    band_counts = (
        sums.withColumn("band_no", band)
        .groupBy("scope")
        .agg(array(*band_structs).alias("bands"), count("band_no").alias("names"))
        .select("scope", inline("bands"), "names")
    )
    return band_counts.withColumn("pct", percent(col("entities"), col("names"))).drop(
        "names"
    )


def _filter_active_entities(sums: DataFrame) -> DataFrame:
    return (
        filter_named_entities(sums)
        .filter(col("qty") > 0)
        .select("scope", col("qty").cast("double"))
    )


def entity_percentiles(
    sums: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact percentiles of the positive entity totals, one row per scope and percentile."""
    fractions = {f"p{percentile}": percentile / 100 for percentile in percentiles}
    quantiles = exact_quantiles(
        _filter_active_entities(sums), ["scope"], "qty", fractions
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), array(*fractions))
    return quantiles.select("scope", explode(percentile_map).alias("pctl", "qty"))


def entity_box_stats(sums: DataFrame) -> DataFrame:
    """Compute box plot statistics of the positive entity totals, one row per scope."""
    active_entities = _filter_active_entities(sums)
    # Small enough to broadcast: one row per year, plus one for all years.
    quartiles = broadcast(exact_quantiles(active_entities, ["scope"], "qty", QUARTILES))
    qty = col("qty")
    is_inlier = qty.between(*tukey_fences())
    return (
        active_entities.join(quartiles, "scope")
        .groupBy("scope")
        .agg(
            count("*").alias("entities"),
            F.min(qty).alias("min_qty"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.max(qty).alias("max_qty"),
            avg(qty).alias("mean_qty"),
            F.min(when(is_inlier, qty)).alias("low_whisker"),
            F.max(when(is_inlier, qty)).alias("high_whisker"),
            count_if(~is_inlier).alias("outliers"),
        )
    )
