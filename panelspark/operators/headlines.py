"""Headline KPIs for dashboards and summary reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    format_number,
    inline,
    lit,
    struct,
)

from panelspark.domain import AMOUNT, BASE_YEAR, COMPARED_YEAR, QUANTITY, SUM_TYPE
from panelspark.functions.formatting import (
    format_currency,
    as_percent,
    in_billions,
    in_millions,
)
from panelspark.functions.numbers import growth_pct, percent, ratio, sum_or_zero
from panelspark.operators.digest import StagedAggregates
from panelspark.operators.facts import require_distinct_years
from panelspark.operators.series import ALL_YEARS, year_total


def compute_kpis(
    aggregates: StagedAggregates,
    base_year: int = BASE_YEAR,
    compared_year: int = COMPARED_YEAR,
    num_months: int | None = None,
) -> DataFrame:
    """Compute one KPI row: totals, unit rates, distinct names, zero-row share and yearly growth.

    ``qty_per_month`` divides by ``num_months``, by default the number of months with quantities.
    A ratio whose divisor is 0 is null.
    """
    require_distinct_years(base_year, compared_year)
    is_qty = col("measure_name") == QUANTITY
    qty = sum_or_zero("total", is_qty).cast(SUM_TYPE)
    amount = sum_or_zero("total", col("measure_name") == AMOUNT).cast(SUM_TYPE)
    divisor = count_if(is_qty) if num_months is None else lit(num_months)
    zero_row_pct = percent(
        sum_or_zero("zero_lines", is_qty), sum_or_zero("lines", is_qty)
    )
    growth = growth_pct(
        year_total(QUANTITY, base_year), year_total(QUANTITY, compared_year)
    )
    return aggregates.months.agg(
        qty.alias("qty_total"),
        amount.alias("amount_total"),
        ratio(qty, divisor).alias("qty_per_month"),
        ratio(amount, qty).alias("avg_ticket"),
        aggregates.names.agg(count_distinct("entity_name")).scalar().alias("entities"),
        zero_row_pct.alias("zero_row_pct"),
        growth.alias("growth_pct"),
    )


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Unpivot :func:`compute_kpis` output into ``figure``, ``value`` and display ``text`` rows."""
    formatters = {
        "qty_total": in_billions,
        "amount_total": lambda value: format_currency(in_billions(value, 1)),
        "qty_per_month": lambda value: in_millions(value, 0),
        "avg_ticket": lambda value: format_currency(format_number(value, 2)),
        "entities": lambda value: format_number(value, 0),
        "zero_row_pct": as_percent,
        "growth_pct": lambda value: as_percent(value, signed=True),
    }
    kpi_structs = (
        struct(
            lit(name).alias("figure"),
            col(name).cast("double").alias("value"),
            formatter(col(name)).alias("text"),
        )
        for name, formatter in formatters.items()
    )
    return kpis.select(inline(array(*kpi_structs)))


def _top_ranked_struct(ranking: DataFrame) -> Column:
    """Return the top-ranked row across all years as a struct; null if the ranking is empty."""
    top_row = ranking.filter((col("scope") == ALL_YEARS) & (col("rank_no") == 1))
    return top_row.select(struct("*")).scalar()


def closing_report(
    kpis: DataFrame,
    category_sums: DataFrame,
    top_categories: DataFrame,
    top_entities: DataFrame,
) -> DataFrame:
    """Build a one-row summary of the KPIs, category count, top category and top entity."""
    summary = kpis.withColumns(
        {
            "categories": category_sums.agg(count_distinct("category")).scalar(),
            "first_category": _top_ranked_struct(top_categories),
            "first_entity": _top_ranked_struct(top_entities),
        }
    )
    return summary.select(
        "qty_total",
        "amount_total",
        "entities",
        "categories",
        "zero_row_pct",
        "growth_pct",
        col("first_category.category").alias("top_category"),
        col("first_category.qty").cast(SUM_TYPE).alias("top_category_qty"),
        col("first_category.pct").alias("top_category_pct"),
        col("first_entity.entity_name").alias("top_entity"),
        col("first_entity.pct").alias("top_entity_pct"),
    )
