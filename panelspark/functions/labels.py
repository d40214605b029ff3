"""Parsing of entity labels: a six-digit code followed by a name, e.g. ``010008 Vale Mirdal``."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, octet_length, substr, substring, when

from panelspark.domain import TOTAL
from panelspark.functions.text import trim

CODE_WIDTH = 6
_CODE = f"[0-9]{{{CODE_WIDTH}}}"


def has_code(label: Column) -> Column:
    """Check whether the label starts with a code."""
    return label.rlike(f"^{_CODE}")


def label_code(label: Column) -> Column:
    """Return the label's code, or null if it has none."""
    return when(has_code(label), substring(label, 1, CODE_WIDTH))


def label_name(label: Column) -> Column:
    """Return the trimmed label without its code."""
    return trim(
        when(has_code(label), substr(label, lit(CODE_WIDTH + 1))).otherwise(label)
    )


def is_total(name: Column) -> Column:
    """Check whether a stored name is ``Total`` (case-insensitive); false for null."""
    return (
        name.isNotNull()
        & (octet_length(name) == len(TOTAL))
        & name.rlike(f"(?i){TOTAL}")
    )


def is_footer(label: Column) -> Column:
    """Check whether the label's name is ``Total`` (case-insensitive); false for null."""
    return label.isNotNull() & label.rlike(rf"(?iU)^(?:{_CODE})?\s*{TOTAL}\s*\z")
