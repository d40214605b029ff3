"""Outlier detection across entities and months."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    exp,
    inline,
    ln,
    map_from_entries,
    struct,
    transform,
    when,
    zip_with,
)

from panelspark.functions.numbers import array_median, ticket
from panelspark.functions.periods import year_and_month
from panelspark.operators.facts import MONTH_KEYS, fact_month_index, sum_by
from panelspark.operators.quantiles import QUARTILES, exact_quantiles, tukey_fences
from panelspark.operators.scaling import broadcast_if_small, evaluate_once
from panelspark.sources.workspace import materialize

_SERIES_KEYS = ["category", "entity_code"]


def find_unit_price_outliers(
    facts: DataFrame, min_entities: int = 5, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Find entities whose amount per procedure is outside their category's Tukey fences.

    Only months with both measures are included, so a missing file does not distort the unit price.
    """
    unit_prices = materialize(
        sum_by(facts, *_SERIES_KEYS, *MONTH_KEYS)
        .filter((col("qty") > 0) & (col("amount") > 0))
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.sum("qty").alias("qty"),
            ticket(F.sum("amount"), F.sum("qty")).alias("ticket"),
        )
    )
    quartiles = exact_quantiles(unit_prices, ["category"], "ticket", QUARTILES)
    eligible_quartiles = broadcast_if_small(
        quartiles.filter(col("group_rows") >= min_entities)
    )
    lower_fence, upper_fence = tukey_fences(iqr_multiplier)
    side = when(col("ticket") < lower_fence, "low").when(
        col("ticket") > upper_fence, "high"
    )
    outliers = unit_prices.join(eligible_quartiles, "category").filter(side.isNotNull())
    return outliers.select(
        *unit_prices.columns, col("p50").alias("median_ticket"), side.alias("side")
    )


def _subtract_seasonal_effects(values_col: str) -> Column:
    """Subtract the effects in the ``season`` map from an array aligned with ``month``."""
    return zip_with(
        "month", values_col, lambda month, value: value - col("season")[month]
    )


def _subtract_entity_level(
    series: DataFrame, seasonal_effects: DataFrame | None
) -> DataFrame:
    """Add ``centred``: the log quantities minus the entity's seasonally adjusted median."""
    if seasonal_effects is None:
        adjusted = series.withColumn("adjusted", col("log"))
    else:
        adjusted = evaluate_once(
            series.join(seasonal_effects, "category"),
            adjusted=_subtract_seasonal_effects("log"),
        )
    with_level = evaluate_once(adjusted, level=array_median(col("adjusted")))
    centred = transform("log", lambda value: value - col("level"))
    return with_level.select(*series.columns, centred.alias("centred"))


def _estimate_seasonal_effects(centred: DataFrame) -> DataFrame:
    """Build a ``season`` map per category, from each month to its median centred log quantity."""
    observations = centred.select("category", inline(arrays_zip("month", "centred")))
    medians = exact_quantiles(
        observations, ["category", "month"], "centred", {"median": 0.5}
    )
    effect_by_month = map_from_entries(collect_list(struct("month", "median")))
    return broadcast_if_small(
        medians.groupBy("category").agg(effect_by_month.alias("season"))
    )


def find_monthly_anomalies(
    facts: DataFrame, num_iterations: int = 4, threshold: float = 1.5
) -> DataFrame:
    """Find monthly totals not explained by the entity's level and the category's seasonality.

    Tukey's median polish decomposes each category's log quantities into an entity effect, a month
    effect and a residual; absolute residuals above ``threshold`` are reported. Each entity's series
    is stored as arrays in one row, so its medians need no shuffle. The series are materialized
    once, and only the month effects are carried between iterations.
    """
    if num_iterations < 1:
        raise ValueError(
            f"median polish needs at least one sweep, not {num_iterations}"
        )
    series = materialize(
        sum_by(facts, *_SERIES_KEYS, fact_month_index().alias("month"))
        .filter(col("qty") > 0)
        .groupBy(*_SERIES_KEYS)
        .agg(
            collect_list(struct("month", "qty", ln("qty").alias("log"))).alias("cells")
        )
        .select(*_SERIES_KEYS, "cells.month", "cells.qty", "cells.log")
    )
    seasonal_effects = None
    for _ in range(num_iterations):
        centred = _subtract_entity_level(series, seasonal_effects)
        seasonal_effects = _estimate_seasonal_effects(centred)
    with_residuals = centred.join(seasonal_effects, "category").withColumn(
        "residual", _subtract_seasonal_effects("centred")
    )
    observations = with_residuals.select(
        *_SERIES_KEYS, inline(arrays_zip("month", "qty", "residual"))
    )
    residual = col("residual")
    return observations.filter(F.abs(residual) > threshold).select(
        *_SERIES_KEYS,
        *year_and_month(col("month")),
        "qty",
        residual,
        (col("qty") / exp(residual)).alias("expected_qty"),
        when(residual > 0, "high").otherwise("low").alias("side"),
    )
