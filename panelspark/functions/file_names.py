"""Column expressions for building extract file names and parsing their measure and month."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    left,
    length,
    lit,
    right,
    substring,
    when,
)

from panelspark.domain import AMOUNT, FILE_PREFIX, MEASURES, QUANTITY, UNKNOWN_MEASURE
from panelspark.functions.text import replace

EXTENSION = ".csv"
_DATE_SUFFIX_LENGTH = len("MMyyyy" + EXTENSION)


def build_extract_file_name(
    measure_name: Column,
    area_code: Column,
    year: Column,
    month: Column,
    prefix: str = FILE_PREFIX,
) -> Column:
    """Build ``{prefix}_{measure}_{area}_{MMyyyy}.csv``, omitting a null (nationwide) area."""
    suffix = format_string(f"%02d%04d{EXTENSION}", month, year)
    return concat_ws("_", lit(prefix), measure_name, area_code, suffix)


def escape_file_name(file_name: Column) -> Column:
    """Percent-encode ``/`` and NUL, which are not allowed in file names."""
    return replace(replace(file_name, "/", "%2F"), "\0", "%00")


def is_csv(file_name: Column) -> Column:
    """Check whether the name ends in ``.csv`` (case-sensitive)."""
    return file_name.endswith(EXTENSION)


def has_date_suffix(file_name: Column) -> Column:
    """Check whether the name ends in ``MMyyyy.csv``; the month is not validated."""
    return file_name.rlike(r"\d{6}\.csv\z")


def series_name(file_name: Column) -> Column:
    """Strip a dated name's suffix to get the prefix shared by files of one area and measure."""
    return left(file_name, length(file_name) - _DATE_SUFFIX_LENGTH)


def parse_file_period(file_name: Column) -> dict[str, Column]:
    """Parse ``period_label``, ``ref_year`` and ``ref_month``; all null without a date suffix."""
    suffix = when(
        has_date_suffix(file_name), right(file_name, lit(_DATE_SUFFIX_LENGTH))
    )
    month = substring(suffix, 1, 2)
    year = substring(suffix, 3, 4)
    return {
        "period_label": concat(month, lit("/"), year),
        "ref_year": year.cast("int"),
        "ref_month": month.cast("int"),
    }


def name_measure(file_name: Column) -> Column:
    """Infer the measure by case-insensitive substring match, the lenient rule used for loading."""
    return (
        when(file_name.rlike("(?i)qtd"), QUANTITY)
        .when(file_name.rlike("(?i)valor"), AMOUNT)
        .otherwise(UNKNOWN_MEASURE)
    )


def prefix_measure(file_name: Column, prefix: str = FILE_PREFIX) -> Column:
    """Return the measure if the name matches ``{prefix}_{measure}_*.csv``, otherwise null.

    This is the strict rule used for analysis.
    """
    matches = [
        when(file_name.startswith(f"{prefix}_{name}_"), name) for name in MEASURES
    ]
    return when(is_csv(file_name), coalesce(*matches))
