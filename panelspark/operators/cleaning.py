"""Parse staged text rows into typed totals and cells.

Line totals are kept separate from cells because the headline metrics use the total reported by the
publisher, which does not always equal the sum of the cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from panelspark.domain import MEASURES, SUM_TYPE
from panelspark.functions.labels import is_footer, label_code, label_name
from panelspark.functions.numbers import number_or_zero, parse_number
from panelspark.functions.periods import is_period, parse_period
from panelspark.operators.scaling import evaluate_once

LINE_COLUMNS = [
    "source_file",
    "line_no",
    "measure_name",
    "period_start",
    "entity_code",
    "entity_name",
]


def is_clean() -> Column:
    """Return whether a staged row has a known measure and a valid period, and is not a footer."""
    is_known_measure = col("measure_name").isin(*MEASURES)
    return (
        is_known_measure
        & is_period(col("period_label"))
        & ~is_footer(col("entity_label"))
    )


def typed_columns() -> dict[str, Column]:
    """Return expressions for a clean row's period start, entity code, name and reported total."""
    label = col("entity_label")
    return {
        "period_start": parse_period(col("period_label")),
        "entity_code": label_code(label),
        "entity_name": label_name(label),
        "total": number_or_zero(col("raw_total")),
    }


def get_clean_rows(staged: DataFrame) -> DataFrame:
    """Return the clean staged rows with :func:`typed_columns` added."""
    return staged.filter(is_clean()).withColumns(typed_columns())


def _rejection_reason() -> Column:
    return (
        when(~is_period(col("period_label")), "bad_period")
        .when(col("measure_name").isin(*MEASURES), None)
        .otherwise("bad_measure")
    )


def get_invalid_rows(staged: DataFrame) -> DataFrame:
    """Return staged rows with an invalid period or measure, along with the rejection ``reason``."""
    return staged.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def with_parsed_cells(staged: DataFrame) -> DataFrame:
    """Parse each row's cells into ``numbers`` (null if not numeric) and add their ``cell_sum``."""
    parsed = evaluate_once(staged, numbers=transform("cells.raw_value", parse_number))
    zero = lit(0).cast(SUM_TYPE)
    cell_sum = aggregate(
        "numbers",
        zero,
        lambda acc, number: coalesce((acc + number).cast(SUM_TYPE), acc),
    )
    return parsed.withColumn("cell_sum", coalesce(cell_sum, zero))


def parse_staged_lines(staged: DataFrame) -> DataFrame:
    """Parse staged lines, dropping footers and parsing each number only once.

    Clean lines have the reported total, cell sum, active cell count, ``categories`` and
    ``numbers``. For invalid lines only ``bad`` is meaningful: it holds the raw row and ``reason``.
    """
    lines = evaluate_once(staged, reason=_rejection_reason())
    is_invalid = isnotnull("reason")
    lines = with_parsed_cells(
        lines.filter(is_invalid | ~is_footer(col("entity_label")))
    )
    active_count = size(F.filter("numbers", lambda number: number > 0))
    typed_exprs = {
        name: when(~is_invalid, column) for name, column in typed_columns().items()
    }
    return lines.withColumns(typed_exprs).select(
        *LINE_COLUMNS,
        "total",
        "cell_sum",
        greatest(active_count, lit(0)).alias("active_cells"),
        col("cells.category").alias("categories"),
        "numbers",
        when(is_invalid, struct(*staged.columns, "reason")).alias("bad"),
    )


def get_line_totals(parsed_lines: DataFrame) -> DataFrame:
    """Return the clean lines from :func:`parse_staged_lines`, without their cells."""
    return parsed_lines.filter(isnull("bad.reason")).drop(
        "categories", "numbers", "bad"
    )


def unpivot_typed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Like :func:`unpivot_cells`, but for the output of :func:`parse_staged_lines`."""
    cell = inline(arrays_zip("categories", "numbers")).alias(
        "category", "value_or_null"
    )
    return _with_zero_filled_values(
        parsed_lines.filter(isnull("bad.reason")).select(*LINE_COLUMNS, cell)
    )


def unpivot_cells(staged: DataFrame) -> DataFrame:
    """Unpivot cells to one row per clean line and category.

    A non-numeric cell is null in ``value_or_null``, which is used for storage so that averages
    skip it, and 0 in ``value_or_zero``, which is used for analysis.
    """
    cells = (
        get_clean_rows(staged)
        .select(*LINE_COLUMNS, inline_outer("cells"))
        .filter(isnotnull("category"))
    )
    parsed = cells.withColumn("value_or_null", parse_number(col("raw_value"))).drop(
        "raw_value"
    )
    return _with_zero_filled_values(parsed)


def _with_zero_filled_values(cells: DataFrame) -> DataFrame:
    return cells.withColumn("value_or_zero", coalesce("value_or_null", lit(0)))
