"""Column expressions for parsing and indexing monthly periods and formatting request labels."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    element_at,
    expr,
    floor,
    format_string,
    lit,
    make_date,
    pmod,
    substring,
    substring_index,
    when,
)

# Portuguese month abbreviations, January first.
MONTH_NAMES = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)


def is_period(label: Column) -> Column:
    """Check whether the label is exactly ``MM/yyyy`` or ``M/yyyy``, year >= 1900; false for null."""
    return label.isNotNull() & label.rlike(r"^(?:0?[1-9]|1[0-2])/(?:19|[2-9]\d)\d\d\z")


def parse_period(label: Column) -> Column:
    """Parse a period label into the first day of its month; null if the label is invalid."""
    year = substring(label, -4, 4)
    month = substring_index(label, "/", 1)
    return when(
        is_period(label), make_date(year.cast("int"), month.cast("int"), lit(1))
    )


def period_label(period_start: Column) -> Column:
    """Format the month as ``MM/yyyy``."""
    return date_format(period_start, "MM/yyyy")


def archive_key(period_start: Column) -> Column:
    """Name of the publisher's monthly archive, such as ``qabr2402.dbf``."""
    return date_format(period_start, "'qabr'yyMM'.dbf'")


def request_label(period_start: Column, measure_name: Column) -> Column:
    """A request in words, such as ``Fev/2024 [qtd_aprovada]``."""
    month_name = element_at(lit(list(MONTH_NAMES)), F.month(period_start))
    return format_string("%s/%d [%s]", month_name, F.year(period_start), measure_name)


def month_calendar(start: date, end: date) -> Column:
    """Return an array of month start dates from ``start`` to ``end``, inclusive."""
    start = start.replace(day=1)
    end = end.replace(day=1)
    if start > end:
        raise ValueError(f"the month range {start:%Y-%m} to {end:%Y-%m} is empty")
    return expr(f"sequence(DATE '{start}', DATE '{end}', INTERVAL 1 MONTH)")


def month_key(year: Column, month: Column) -> Column:
    """Return the month as an integer key in ``yyyyMM`` format."""
    return year * 100 + month


def month_number(year: Column | int, month: Column | int) -> Column | int:
    """Return the number of months since January of year 0, so consecutive months differ by 1."""
    return year * 12 + month - 1


def year_and_month(month_index: Column) -> list[Column]:
    """Convert a :func:`month_number` back to ``ref_year`` and ``ref_month`` columns."""
    return [
        floor(month_index / 12).cast("int").alias("ref_year"),
        (pmod(month_index, lit(12)) + 1).cast("int").alias("ref_month"),
    ]
