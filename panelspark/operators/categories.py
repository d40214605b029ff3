"""Category rankings, growth and seasonality.

Each function scans the facts once and aggregates them by category and month or year. The result is
small regardless of the number of entities, so subsequent windows can be unpartitioned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    first,
    least,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from panelspark.domain import BASE_YEAR, COMPARED_YEAR
from panelspark.functions.numbers import (
    growth_direction,
    growth_pct,
    percent,
    ratio,
    sum_or_zero,
)
from panelspark.functions.text import truncate_label
from panelspark.operators.facts import (
    MONTH_KEYS,
    require_distinct_years,
    sum_comparison_years,
)
from panelspark.operators.scaling import top_per_group
from panelspark.operators.series import explode_scopes

# A category is four digits, a space and a name; chart labels show only the name.
_NAME_START = 6


def _short_label(end_pos: int) -> Column:
    return truncate_label(col("category"), _NAME_START, end_pos).alias("short_label")


def sum_by_category(
    facts: DataFrame,
    period_cols: Sequence[str] = MONTH_KEYS,
    measures: Sequence[str] = ("qty",),
) -> DataFrame:
    """Sum measures by category and period. The result can be passed as ``facts`` in this module."""
    sums = (sum_or_zero(name).alias(name) for name in measures)
    return facts.groupBy("category", *period_cols).agg(*sums)


def _zero_filled_sums(
    facts: DataFrame, period_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Like :func:`sum_by_category`, but zero-fill periods where only other categories have rows."""
    period = struct(*period_cols)
    sums = sum_by_category(facts, period_cols, measures)
    by_category = (
        sums.withColumn("periods", collect_set(period).over(Window.partitionBy()))
        .groupBy("category")
        .agg(
            first("periods").alias("periods"),
            map_from_entries(collect_list(struct(period, struct(*measures)))).alias(
                "own"
            ),
        )
    )
    grid = by_category.select("category", "own", explode("periods").alias("period"))
    period_sums = try_element_at("own", "period")
    filled_cols = (coalesce(period_sums[name], lit(0)).alias(name) for name in measures)
    return grid.select("category", "period.*", *filled_cols)


def compute_category_totals(
    facts: DataFrame, measures: Sequence[str] = ("qty", "amount")
) -> DataFrame:
    """Compute overall and yearly totals per category, with zeros for inactive years."""
    yearly = _zero_filled_sums(facts, ["ref_year"], measures)
    scoped = yearly.select(explode_scopes(col("ref_year")), "category", *measures)
    return scoped.groupBy("scope", "category").agg(
        *(
            F.sum(name).cast(yearly.schema[name].dataType).alias(name)
            for name in measures
        )
    )


def top_categories(
    facts: DataFrame, top_n: int = 10, measure: str = "qty"
) -> DataFrame:
    """Return the top categories overall and per year; ``pct`` is relative to the top-N subtotal."""
    totals = compute_category_totals(facts, [measure])
    top_totals = top_per_group(totals, ["scope"], [desc(measure), "category"], top_n)
    share = percent(
        col(measure), F.sum(measure).over(Window.partitionBy("scope"))
    ).alias("pct")
    return top_totals.select(
        "scope", "rank_no", "category", _short_label(46), measure, share
    )


def _rank_by_growth(sums: DataFrame) -> DataFrame:
    growth = growth_pct(col("base_qty"), col("comp_qty"))
    return sums.filter(col("base_qty") != 0).select(
        "category",
        "base_qty",
        "comp_qty",
        growth.alias("growth_pct"),
        growth_direction(growth).alias("direction"),
        row_number().over(Window.orderBy(growth, "category")).alias("rank_no"),
    )


def category_growth(
    facts: DataFrame, base_year: int = BASE_YEAR, compared_year: int = COMPARED_YEAR
) -> DataFrame:
    """Compute growth for categories with a non-zero base-year quantity, ranked lowest first."""
    return _rank_by_growth(
        sum_comparison_years(facts, ["category"], base_year, compared_year)
    )


def _summarize_yearly_activity(
    facts: DataFrame, base_year: int, compared_year: int
) -> DataFrame:
    require_distinct_years(base_year, compared_year)
    agg_exprs = []
    for prefix, year in (("base", base_year), ("comp", compared_year)):
        in_year = col("ref_year") == year
        agg_exprs.append(sum_or_zero("qty", in_year).alias(f"{prefix}_qty"))
        agg_exprs.append(
            count_if(in_year & (col("qty") > 0)).cast("int").alias(f"{prefix}_months")
        )
    activity = sum_by_category(facts).groupBy("category").agg(*agg_exprs)
    return activity.withColumn("is_complete", least("base_months", "comp_months") == 12)


def category_completeness(
    facts: DataFrame, base_year: int = BASE_YEAR, compared_year: int = COMPARED_YEAR
) -> DataFrame:
    """Count months with a positive quantity in both years and flag categories that have all 24."""
    excluded_count = count_if(~col("is_complete")).over(Window.partitionBy())
    return _summarize_yearly_activity(facts, base_year, compared_year).select(
        "category",
        "base_months",
        "comp_months",
        "is_complete",
        excluded_count.alias("excluded_categories"),
    )


def compute_complete_category_growth(
    facts: DataFrame, base_year: int = BASE_YEAR, compared_year: int = COMPARED_YEAR
) -> DataFrame:
    """Like :func:`category_growth`, but exclude categories distorted by inactive months."""
    return _rank_by_growth(
        _summarize_yearly_activity(facts, base_year, compared_year).filter(
            "is_complete"
        )
    )


def growth_extremes(growth: DataFrame, top_n: int = 8) -> DataFrame:
    """Return the top and bottom categories by growth. The two can overlap in a short ranking."""
    rank = col("rank_no")
    sides = array(
        when(rank <= top_n, "low"), when(rank > col("ranked") - top_n, "high")
    )
    with_count = growth.withColumn("ranked", count("*").over(Window.partitionBy()))
    return with_count.withColumn("side", explode(array_compact(sides))).select(
        "side", "category", "rank_no", _short_label(38), "growth_pct", "direction"
    )


def _top_category_monthly_sums(facts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``rank_no`` and quantity of the top categories for every month in the facts."""
    monthly_sums = _zero_filled_sums(facts, MONTH_KEYS, ["qty"])
    with_totals = monthly_sums.withColumn(
        "total", F.sum("qty").over(Window.partitionBy("category"))
    )
    rank = dense_rank().over(Window.orderBy(desc("total"), "category"))
    return with_totals.withColumn("rank_no", rank).filter(col("rank_no") <= top_n)


def build_period_category_matrix(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Pivot to one row per month and one column per top category, listed in ``categories``.

    Columns are named by rank, so the schema does not depend on the data.
    """
    rank = col("rank_no")
    ranked_categories = sort_array(collect_list(struct(rank, "category")))["category"]
    pivot_cols = (
        F.max(when(rank == rank_no, col("qty"))).alias(f"qty_{rank_no:02d}")
        for rank_no in range(1, top_n + 1)
    )
    by_month = _top_category_monthly_sums(facts, top_n).groupBy(*MONTH_KEYS)
    return by_month.agg(ranked_categories.alias("categories"), *pivot_cols)


def seasonality_index(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Divide each top category's monthly quantity by its mean, including inactive months."""
    monthly_mean = ratio(col("total"), count("*").over(Window.partitionBy("category")))
    season_index = ratio(col("qty"), monthly_mean).alias("season_index")
    return _top_category_monthly_sums(facts, top_n).select(
        "category", *MONTH_KEYS, "qty", season_index
    )
