"""Monthly and yearly time series built from the supplied line totals."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    format_number,
    inline,
    isnotnull,
    lit,
    percentile,
    row_number,
    stddev_samp,
    struct,
    when,
)

from panelspark.domain import (
    AMOUNT,
    BASE_YEAR,
    COMPARED_YEAR,
    MEASURES,
    QUANTITY,
    SUM_TYPE,
)
from panelspark.functions.formatting import (
    format_currency,
    growth_text,
    in_billions,
    in_millions,
)
from panelspark.functions.numbers import growth_direction, growth_pct, sum_or_zero
from panelspark.functions.periods import period_label
from panelspark.operators.facts import require_distinct_years
from panelspark.operators.quantiles import QUARTILES
from panelspark.operators.scaling import top_per_group

ALL_YEARS = "all"


def explode_scopes(year: Column) -> Column:
    """Return a generator that emits each row twice, with ``scope`` set to ``all`` and to its year."""
    return explode(array(lit(ALL_YEARS), year.cast("string"))).alias("scope")


def _sum_by_month(totals: DataFrame) -> DataFrame:
    """Sum both measures per month; a measure with no lines is null."""
    measure = col("measure_name")
    total = col("total")
    return totals.groupBy("period_start").agg(
        F.sum(when(measure == QUANTITY, total)).cast(SUM_TYPE).alias("qty_total"),
        F.sum(when(measure == AMOUNT, total)).cast(SUM_TYPE).alias("amount_total"),
    )


def monthly_totals(totals: DataFrame) -> DataFrame:
    """Return the quantity and amount of each month that has both, in date order."""
    complete_months = _sum_by_month(totals).filter(
        isnotnull("qty_total") & isnotnull("amount_total")
    )
    label = period_label(col("period_start")).alias("period_label")
    monthly = complete_months.select("period_start", label, "qty_total", "amount_total")
    return monthly.orderBy("period_start")


def distinct_periods(totals: DataFrame) -> DataFrame:
    """Return the distinct months in date order, flagging available measures and complete years."""
    month = col("period_start")
    months_in_year = count("qty_total").over(Window.partitionBy(F.year(month)))
    periods = _sum_by_month(totals).select(
        month,
        period_label(month).alias("period_label"),
        F.year(month).alias("ref_year"),
        isnotnull("qty_total").alias("has_qty"),
        isnotnull("amount_total").alias("has_amount"),
        (months_in_year == 12).alias("full_year"),
    )
    return periods.orderBy(month)


def filter_years(monthly: DataFrame, years: Collection[int]) -> DataFrame:
    """Keep the rows whose ``period_start`` falls in ``years``, or all rows if ``years`` is empty."""
    return monthly.filter(F.year("period_start").isin(*years)) if years else monthly


def build_series_table(
    monthly: DataFrame,
    years: Collection[int] = (),
    measures: Collection[str] = MEASURES,
) -> DataFrame:
    """Return monthly totals for the given years and measures, numbered and formatted for display."""
    if not measures or set(measures) - set(MEASURES):
        raise ValueError(f"measures must be one or both of {MEASURES}, not {measures}")
    qty = col("qty_total")
    amount = col("amount_total")
    columns = [
        (QUANTITY, format_number(qty, 0).alias("qty_text")),
        (AMOUNT, format_currency(format_number(amount, 2)).alias("amount_text")),
        (QUANTITY, in_millions(qty).alias("qty_millions")),
        (AMOUNT, format_currency(in_billions(amount)).alias("amount_billions")),
    ]
    return filter_years(monthly, years).select(
        "period_label",
        row_number().over(Window.orderBy("period_start")).alias("row_no"),
        *(column for measure, column in columns if measure in measures),
    )


def find_peak_months(monthly: DataFrame) -> DataFrame:
    """Return the month with the highest quantity, overall and per year; ties go to the earliest."""
    scoped = monthly.select(
        explode_scopes(F.year("period_start")), "period_start", "qty_total"
    )
    sort_order = [desc("qty_total"), "period_start"]
    return top_per_group(scoped, ["scope"], sort_order, 1).drop("rank_no")


def with_peak_flag(monthly: DataFrame) -> DataFrame:
    """Add ``is_peak``, true for the month with the highest quantity; ties go to the earliest."""
    rank = row_number().over(Window.orderBy(desc("qty_total"), "period_start"))
    return monthly.withColumn("is_peak", rank == 1).orderBy("period_start")


def describe_months(monthly: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the monthly quantities, with exact quartiles."""
    qty = col("qty_total").cast("double")
    return monthly.agg(
        count("*").alias("months"),
        avg(qty).alias("mean_qty"),
        stddev_samp(qty).alias("std_qty"),
        F.min(qty).alias("min_qty"),
        *(
            percentile(qty, quantile).alias(name)
            for name, quantile in QUARTILES.items()
        ),
        F.max(qty).alias("max_qty"),
    )


def annual_totals(totals: DataFrame) -> DataFrame:
    """Sum both measures per year; ``full_year`` is true if all twelve months have quantities."""
    by_year = _sum_by_month(totals).groupBy(F.year("period_start").alias("ref_year"))
    return by_year.agg(
        F.sum("qty_total").cast(SUM_TYPE).alias("qty"),
        F.sum("amount_total").cast(SUM_TYPE).alias("amount"),
        count("qty_total").cast("int").alias("months"),
        (count("qty_total") == 12).alias("full_year"),
    )


def year_total(measure: str, year: int) -> Column:
    """Return an aggregate expression for a measure's total in one year, or 0 if no lines match."""
    condition = (col("measure_name") == measure) & (F.year("period_start") == year)
    return sum_or_zero("total", condition).cast(SUM_TYPE)


def compare_years(
    totals: DataFrame, base_year: int = BASE_YEAR, compared_year: int = COMPARED_YEAR
) -> DataFrame:
    """Return one row per measure with its totals in two years and the change between them."""
    require_distinct_years(base_year, compared_year)
    measure_structs = (
        struct(
            lit(measure).alias("measure_name"),
            year_total(measure, base_year).alias("base_total"),
            year_total(measure, compared_year).alias("comp_total"),
        )
        for measure in MEASURES
    )
    measure_totals = totals.agg(array(*measure_structs).alias("rows")).select(
        inline("rows")
    )
    base = col("base_total")
    compared = col("comp_total")
    return measure_totals.withColumns(
        {
            "growth_pct": growth_pct(base, compared),
            "direction": growth_direction(growth_pct(base, compared)),
            "growth_text": growth_text(base, compared),
        }
    )
