"""Compute all dashboard and report aggregates in a single pass over the staged rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    month,
    posexplode,
    struct,
    transform,
    trunc,
    when,
    year,
)

from panelspark.domain import QUANTITY
from panelspark.functions.numbers import number_or_zero, sum_or_zero
from panelspark.operators.cleaning import get_clean_rows, is_clean, typed_columns
from panelspark.operators.scaling import evaluate_once
from panelspark.sources.workspace import materialize

_MONTH, _NAME, _CATEGORY, _FILE, _HEADING, _UNCLEAN = range(6)


class StagedAggregates(NamedTuple):
    """Precomputed aggregates that can be queried instead of the staged rows.

    Attributes:
        months: totals per measure and month, with ``lines`` and ``zero_lines`` counts.
        names: the same metrics per ``entity_name`` and year, for quantities only.
        categories: facts with the quantity per category and month.
        sums: all of the above plus the inputs to :meth:`shape`, tagged by ``grain``.
    """

    months: DataFrame
    names: DataFrame
    categories: DataFrame
    sums: DataFrame

    def shape(self) -> DataFrame:
        """Count files, rows and columns per measure, before and after cleaning.

        Clean files are those with a label column, and clean columns are their categories.
        Requires rows staged with ``every_line=True``.
        """
        grain = col("grain")
        is_column = (grain == _HEADING) & (col("category") != "")
        return self.sums.groupBy("measure_name").agg(
            sum_or_zero("lines", grain == _FILE).alias("raw_files"),
            sum_or_zero("lines", grain.isin(_MONTH, _UNCLEAN)).alias("raw_rows"),
            count_if(is_column).alias("raw_columns"),
            sum_or_zero(col("lines") - col("zero_lines"), grain == _FILE).alias(
                "clean_files"
            ),
            count_if(is_column & (col("total") > 0)).alias("clean_columns"),
            sum_or_zero("lines", grain == _MONTH).alias("clean_rows"),
        )


def digest(staged: DataFrame, *, by_category: bool = True) -> StagedAggregates:
    """Aggregate clean rows by month, by name and by category, reading and parsing them only once.

    The category cells are not read when ``by_category`` is false.
    """
    # A quantity line explodes into one value for its month, one for its name and one per category.
    total = _cell_struct(lit(None), col("raw_total"))
    cells = coalesce("cells", array()) if by_category else array()
    qty_values = concat(array(total, total), cells)
    line_values = when(col("measure_name") == QUANTITY, qty_values).otherwise(
        array(total)
    )
    rows = get_clean_rows(staged)
    grain = least("at", lit(_CATEGORY))
    if "headings" in staged.columns:
        clean = col("clean")
        rows = evaluate_once(staged, clean=is_clean(), heads=isnotnull("headings"))
        rows = rows.withColumns(
            {name: when(clean, expr) for name, expr in typed_columns().items()}
        )
        line_values = when(clean, line_values).otherwise(_profile_marker_cells())
        header_grain = _FILE + least("at", lit(1))
        grain = when(clean, grain).when(col("heads"), header_grain).otherwise(_UNCLEAN)

    exploded = rows.select("*", posexplode(line_values).alias("at", "figure"))
    period = col("period_start")
    value = col("value")
    sums = materialize(
        evaluate_once(exploded, value=number_or_zero(col("figure.raw_value")))
        .groupBy(
            grain.alias("grain"),
            "measure_name",
            when(grain == _NAME, trunc(period, "year"))
            .otherwise(period)
            .alias("period_start"),
            when(grain == _NAME, col("entity_name")).alias("entity_name"),
            "figure.category",
        )
        .agg(
            F.sum(value).alias("total"),
            count("*").alias("lines"),
            count_if(value == 0).alias("zero_lines"),
        )
    )
    months, names, cells = (
        sums.filter(col("grain") == level) for level in (_MONTH, _NAME, _CATEGORY)
    )
    categories = cells.select(
        year(period).alias("ref_year"),
        month(period).alias("ref_month"),
        "category",
        col("total").alias("qty"),
    )
    return StagedAggregates(months, names, categories, sums)


def _cell_struct(category: Column, raw_value: Column) -> Column:
    return struct(category.alias("category"), raw_value.alias("raw_value"))


def _profile_marker_cells() -> Column:
    """Build one marker cell for a line that is not clean, plus one per field for a header line.

    The marker value is 1 for a file or column that cleaning retains.
    """
    headings = col("headings")

    def build_column_marker(name: Column, index: Column) -> Column:
        return _cell_struct(
            name, when(headings.labelled & headings.category[index].isNotNull(), "1")
        )

    line_marker = array(_cell_struct(lit(None), when(headings.labelled, "1")))
    return concat(
        line_marker, coalesce(transform(headings.header, build_column_marker), array())
    )
