"""Parsing of numbers formatted as ``1.234,56``, and arithmetic that handles division by zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    get,
    lit,
    shiftright,
    sort_array,
    try_divide,
    try_mod,
    when,
)

from panelspark.domain import CELL_TYPE, NO_ACTIVITY_MARKER
from panelspark.functions.text import replace, trim

_NUMBER = r"^[+-]?\d{1,15}(?:,\d+)?\z"
_UNPADDED_NUMBER = r"^\d[\d.]{0,14}(?:,\d+)?\z"


def _strip_quotes(raw: Column) -> Column:
    return btrim(trim(raw), lit('"'))


def parse_number(raw: Column) -> Column:
    """Parse a cell to two decimal places (half-up); null for ``-``, blank or invalid input.

    Padding and outer quotes are ignored and every ``.`` is a thousands separator, so ``1.5`` is 15.
    Nearly all cells are ``-`` or unpadded; checking those cases first is three times faster.
    """
    digits = replace(_strip_quotes(raw), ".")
    numeric_text = (
        when(raw == NO_ACTIVITY_MARKER, None)
        .when(raw.rlike(_UNPADDED_NUMBER), replace(raw, "."))
        .when(digits.rlike(_NUMBER), digits)
    )
    return replace(numeric_text, ",", ".").cast(CELL_TYPE)


def number_or_zero(raw: Column) -> Column:
    """Parse a cell as a number, defaulting to 0 for non-numeric input."""
    return coalesce(parse_number(raw), lit(0))


def is_empty_cell(raw: Column) -> Column:
    """Check whether the cell is intentionally empty: null, blank or ``-``."""
    return raw.isNull() | _strip_quotes(raw).isin("", NO_ACTIVITY_MARKER)


def is_fractional(number: Column) -> Column:
    """Check whether a parsed number has a non-zero fractional part."""
    return number != number.cast("bigint").cast(CELL_TYPE)


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum the values, optionally filtered by ``where``, returning 0 instead of null."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double; null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``; null when the total is 0."""
    return ratio(part.cast("double") * 100, total)


def growth_pct(base: Column, compared: Column) -> Column:
    """Return the percent change from ``base`` to ``compared``; null when the base is 0."""
    return percent(compared - base, base)


def growth_direction(growth: Column) -> Column:
    """Return ``fall`` for negative growth and ``rise`` for zero or positive growth."""
    return when(growth < 0, "fall").when(growth >= 0, "rise")


def ticket(amount: Column, qty: Column) -> Column:
    """Return the average amount per procedure; null unless the quantity is positive.

    The division uses whole cents, so equal prices produce an identical double at any volume.
    """
    return when(qty > 0, ratio(amount * 100, qty * lit(Decimal(100))))


def rounded_ratio(
    numerator: Column, denominator: Column, places: int, *, half_even: bool = False
) -> Column:
    """Return the exact quotient rounded once, half-up or half-even; null for a zero denominator.

    Spark's decimal division already rounds, which can turn a near-tie into a tie. Rounding is
    based on the remainder instead, to avoid double-rounding errors.
    """
    dividend = F.abs(numerator.cast("decimal(30,2)")) * 10**places
    divisor = F.abs(denominator.cast("decimal(30,2)"))
    remainder = try_mod(dividend, divisor)
    quotient = try_divide(dividend - remainder, divisor).cast("decimal(32,0)")
    round_up_on_tie = quotient % 2 == 1 if half_even else lit(True)
    round_up = (remainder * 2 > divisor) | (
        (remainder * 2 == divisor) & round_up_on_tie
    )
    magnitude = (quotient + round_up.cast("int")) * lit(Decimal(1).scaleb(-places))
    return when((numerator < 0) != (denominator < 0), -magnitude).otherwise(magnitude)


def array_median(values: Column) -> Column:
    """Return the median of a short, null-free array, averaging the middle two for even sizes."""
    ordered = sort_array(values)
    size = F.size(values)
    return (
        get(ordered, shiftright(size - 1, 1)) + get(ordered, shiftright(size, 1))
    ) / 2
