"""Number formatting for display. Exact values are rounded once, using half-even rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, translate, when

from panelspark.functions.numbers import growth_pct, rounded_ratio
from panelspark.functions.text import replace

_MILLIONTH = Decimal("0.000001")
_BILLIONTH = Decimal("0.000000001")


def format_localized_number(number: Column, places: int = 0) -> Column:
    """Format a number with the separators used in extracts, e.g. ``1.234`` or ``1.234,50``."""
    text = format_number(number, places)
    return translate(text, ",.", ".,") if places else replace(text, ",", ".")


def in_millions(number: Column, places: int = 1) -> Column:
    """Format a number in millions, e.g. ``1,234.5M``."""
    return concat(format_number(number * lit(_MILLIONTH), places), lit("M"))


def in_billions(number: Column, places: int = 2) -> Column:
    """Format a number in billions, e.g. ``0.12Bi``."""
    return concat(format_number(number * lit(_BILLIONTH), places), lit("Bi"))


def format_currency(text: Column) -> Column:
    """Prefix a formatted number with the currency symbol."""
    return concat(lit("R$ "), text)


def as_percent(number: Column, places: int = 1, *, signed: bool = False) -> Column:
    """Format a percentage, e.g. ``4.2%``, or ``+4.2%`` if ``signed``."""
    sign = when(number < 0, "-").otherwise("+" if signed else "")
    return concat(sign, format_number(F.abs(number), places), lit("%"))


def growth_text(base: Column, compared: Column, places: int = 1) -> Column:
    """Format a signed percent change, e.g. ``+4.2%``; a decrease that rounds to 0 is ``-0.0%``."""
    magnitude = F.abs(
        rounded_ratio((compared - base) * 100, base, places, half_even=True)
    )
    sign = when(growth_pct(base, compared) < 0, "-").otherwise("+")
    return concat(sign, magnitude.cast("string"), lit("%"))
