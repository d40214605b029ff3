"""Production trends per entity.

Windows run over an entity's monthly totals, never its raw facts, so each window partition holds
only a few dozen rows even for a hot key.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    least,
    lit,
    map_from_entries,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
)

from panelspark.domain import (
    BASE_YEAR,
    COMPARED_YEAR,
    FIRST_MONTH,
    LAST_MONTH,
    QUANTITY,
    SUM_TYPE,
)
from panelspark.functions.numbers import growth_pct, percent, ratio, sum_or_zero
from panelspark.functions.periods import month_number, year_and_month
from panelspark.operators.facts import (
    MONTH_KEYS,
    fact_month_index,
    require_distinct_years,
    sum_by,
    sum_comparison_years,
)
from panelspark.operators.scaling import broadcast_if_small
from panelspark.sources.workspace import materialize


def compute_monthly_trend(
    facts: DataFrame, first_month: date = FIRST_MONTH, last_month: date = LAST_MONTH
) -> DataFrame:
    """Build a zero-filled monthly series per entity, with growth rates and running totals."""
    first_index, last_index = (
        month_number(day.year, day.month) for day in (first_month, last_month)
    )
    month, qty = col("month"), col("qty")
    entities = (
        sum_by(facts, "entity_code", fact_month_index().alias("month"))
        .filter(month.between(first_index, last_index))
        .groupBy("entity_code")
        .agg(map_from_entries(collect_list(struct(month, qty))).alias("sums"))
    )
    reported_qty = try_element_at("sums", month)
    series = entities.withColumn(
        "month", explode(sequence(lit(first_index), lit(last_index)))
    ).select(
        "entity_code",
        month,
        *year_and_month(month),
        reported_qty.isNotNull().alias("reported"),
        coalesce(reported_qty, lit(0)).alias("qty"),
    )
    entity_window = Window.partitionBy("entity_code").orderBy(month)
    ytd_window = Window.partitionBy("entity_code", "ref_year").orderBy(month)
    rolling_12_qty = F.sum(qty).over(entity_window.rowsBetween(-11, 0))
    return series.select(
        "entity_code",
        *MONTH_KEYS,
        "reported",
        qty,
        growth_pct(lag(qty).over(entity_window), qty).alias("mom_pct"),
        growth_pct(lag(qty, 12).over(entity_window), qty).alias("yoy_pct"),
        F.sum(qty).over(ytd_window).alias("ytd_qty"),
        when(month >= first_index + 11, rolling_12_qty).alias("rolling_12_qty"),
    )


def fit_linear_trend(
    facts: DataFrame, origin: date = FIRST_MONTH, min_months: int = 3
) -> DataFrame:
    """Fit a least-squares line to each entity's monthly totals; ``origin`` is month 0."""
    elapsed_months = fact_month_index() - month_number(origin.year, origin.month)
    fits = (
        sum_by(facts, "entity_code", elapsed_months.alias("t"))
        .groupBy("entity_code")
        .agg(
            count("*").cast("int").alias("months"),
            regr_slope("qty", "t").alias("slope"),
            regr_intercept("qty", "t").alias("intercept"),
            when(F.min("qty") != F.max("qty"), regr_r2("qty", "t")).alias("r2"),
        )
    )
    return fits.filter(col("months") >= min_months)


def find_zero_streaks(totals: DataFrame, min_months: int = 2) -> DataFrame:
    """Find runs of consecutive months in which an entity was listed with a total quantity of 0."""
    month, qty = col("period_start"), col("qty")
    monthly = (
        totals.filter((col("measure_name") == QUANTITY) & isnotnull("entity_code"))
        .groupBy("entity_code", month)
        .agg(F.sum("total").alias("qty"))
    )
    entity_window = Window.partitionBy("entity_code")
    active_month = when(qty > 0, month)
    zero_months = monthly.withColumns(
        {
            "began": F.min(active_month).over(entity_window),
            "ended": F.max(active_month).over(entity_window),
        }
    ).filter(qty == 0)
    # Gaps and islands: month index minus row number is constant across consecutive months.
    streak_id = month_number(F.year(month), F.month(month)) - row_number().over(
        entity_window.orderBy(month)
    )
    streaks = (
        zero_months.withColumn("run", streak_id)
        .groupBy("entity_code", "run")
        .agg(
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            count("*").cast("int").alias("months"),
            (count_if(col("began") < month) > 0).alias("produced_before"),
            (count_if(col("ended") > month) > 0).alias("produced_after"),
        )
    )
    return streaks.filter(col("months") >= min_months).drop("run")


def find_declining_services(
    facts: DataFrame, base_year: int = BASE_YEAR, compared_year: int = COMPARED_YEAR
) -> DataFrame:
    """Find entities whose volume fell in a category, with their share of that category's losses."""
    yearly_totals = materialize(
        sum_comparison_years(
            facts, ["category", "entity_code"], base_year, compared_year
        )
    )
    base = col("base_qty")
    compared = col("comp_qty")
    has_declined = (base > 0) & (compared < base)
    category_losses = yearly_totals.groupBy("category").agg(
        sum_or_zero(base - compared, has_declined).alias("losses"),
        (F.sum(compared) < F.sum(base)).alias("category_fell"),
    )
    return (
        yearly_totals.filter(has_declined)
        .join(broadcast_if_small(category_losses), "category")
        .select(
            *yearly_totals.columns,
            growth_pct(base, compared).alias("growth_pct"),
            percent(base - compared, col("losses")).alias("loss_pct"),
            "category_fell",
        )
    )


def price_volume_split(
    facts: DataFrame, base_year: int = BASE_YEAR, compared_year: int = COMPARED_YEAR
) -> DataFrame:
    """Factor each entity's change in amount into Laspeyres volume and Paasche price indices.

    Only categories with a positive quantity and amount in both years are compared.
    """
    require_distinct_years(base_year, compared_year)
    aggregations = {
        f"{prefix}_{measure}": sum_or_zero(measure, col("ref_year") == year)
        for prefix, year in (("base", base_year), ("comp", compared_year))
        for measure in ("qty", "amount")
    }
    comparable = (
        facts.filter(col("ref_year").isin(base_year, compared_year))
        .groupBy("entity_code", "category")
        .agg(*(column.alias(name) for name, column in aggregations.items()))
        .filter(least(*aggregations) > 0)
    )
    amount_at_base_prices = F.sum(
        col("comp_qty") * ratio(col("base_amount"), col("base_qty"))
    )
    base = F.sum("base_amount")
    compared = F.sum("comp_amount")
    return comparable.groupBy("entity_code").agg(
        count("*").cast("int").alias("categories"),
        base.cast(SUM_TYPE).alias("base_amount"),
        compared.cast(SUM_TYPE).alias("comp_amount"),
        amount_at_base_prices.alias("amount_at_base_prices"),
        ratio(amount_at_base_prices, base).alias("volume_index"),
        ratio(compared, amount_at_base_prices).alias("price_index"),
    )
