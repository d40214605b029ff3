"""Exact quantiles of groups too large for one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile, percentile_approx, when

from panelspark.operators.scaling import broadcast_if_small

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    accuracy: int = 2000,
) -> DataFrame:
    """Return ``group_rows`` and one column per named quantile for each group with non-null keys.

    Quantile ``p`` is the value at position ``p * (n - 1)``, interpolated linearly. Spark's built-in
    ``percentile`` holds all values of a group in one task's memory. To avoid that, a first pass
    uses approximate percentiles to bound each target position. A second pass keeps the distinct
    values within the bounds, about ``4 / accuracy`` of the group per quantile, and only counts the
    values in the gaps between them. ``df`` is scanned twice.
    """
    value = col("_value")
    values = df.select(*keys, col(column).cast("double").alias("_value")).dropna()
    margin = 2 / accuracy
    bound_probs = [
        min(max(p + sign * margin, 0.0), 1.0)
        for p in quantiles.values()
        for sign in (-1, 1)
    ]
    approx_bounds = percentile_approx(value, bound_probs, accuracy).alias("_edges")

    bounds = [
        (col("_edges")[i], col("_edges")[i + 1]) for i in range(0, len(bound_probs), 2)
    ]
    in_bounds = reduce(or_, (value.between(low, high) for low, high in bounds))
    gap_index = reduce(add, ((value > high).cast("int") for _, high in bounds))
    buckets = (
        values.join(
            broadcast_if_small(values.groupBy(*keys).agg(approx_bounds)), list(keys)
        )
        .groupBy(
            *keys, gap_index.alias("_gap"), when(in_bounds, value).alias("_inside")
        )
        .agg(
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
            count("*").alias("_size"),
        )
    )
    # Rounding can put a target position on the first or last value of a gap, so keep both endpoints.
    weighted = buckets.select(
        *keys, expr("stack(2, _low, _size - 1, _high, 1L) AS (_value, _rows)")
    )
    exact_values = percentile(
        value, [float(p) for p in quantiles.values()], col("_rows")
    )
    return weighted.groupBy(*keys).agg(
        F.sum("_rows").alias("group_rows"),
        *(exact_values[i].alias(name) for i, name in enumerate(quantiles)),
    )


def tukey_fences(iqr_multiplier: float = 1.5) -> tuple[Column, Column]:
    """Return the outlier bounds ``iqr_multiplier`` IQRs below ``p25`` and above ``p75``."""
    distance = (col("p75") - col("p25")) * iqr_multiplier
    return col("p25") - distance, col("p75") + distance
