"""Column expressions for parsing and formatting ``;``-delimited text.

Spark's CSV reader is unsuitable for these files: it applies one header to all of them, and it
recognises a quote only at the start of a field. Here a quote at any position toggles quoting, a
doubled quote inside quotes is an escaped quote, and an unclosed quote runs to the end of the line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substr,
    transform,
    when,
)

from panelspark.functions.text import non_blank, replace

BYTE_ORDER_MARK = "\ufeff"

_LEADING_BOM_AND_WHITESPACE = rf"(?U)^{BYTE_ORDER_MARK}?+\s*+"
_FIELD_AND_SEPARATOR = r'\G((?:[^;"]++|"[^"]*+"?+)*+);'
_QUOTED_PART = r'"((?:[^"]++|"")*+)"?'
_PADDING = r"(?Umd)^[^\S\n]++|(?<=\S)[^\S\n]++$"
# Matches lines with no padding, no escaped quotes and no delimiters inside quotes.
_SIMPLE_LINE = r'(?U)^(?:[!#-~]++|"(?!\s)[^";]*+(?<!\s)"(?!"))*+\z'


def text_lines(text: Column) -> Column:
    """Split text into non-blank lines, header first, stripping the BOM and line endings."""
    start = when(text.startswith(BYTE_ORDER_MARK), 2).otherwise(1)
    return F.filter(split(replace(substr(text, start), "\r\n", "\n"), "\n"), non_blank)


def header_line(text: Column) -> Column:
    """Return the first non-blank line of a file, or an empty string if there is none."""
    return regexp_extract(text, _LEADING_BOM_AND_WHITESPACE + r"([^\n]*+)", 1)


def data_line_count(text: Column) -> Column:
    """Count the non-blank lines after the header."""
    return greatest(size(text_lines(text)) - 1, lit(0))


def has_data_line(text: Column) -> Column:
    """Check whether the file has a non-blank line after its header."""
    return text.rlike(_LEADING_BOM_AND_WHITESPACE + r"[^\n]*+\s*+\S")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, trimmed fields."""
    # A line never contains a line feed, so it is a safe placeholder for unquoted delimiters.
    separated = regexp_replace(line, _FIELD_AND_SEPARATOR, "$1\n")
    unquoted = replace(regexp_replace(separated, _QUOTED_PART, "$1"), '""', '"')
    fields = split(regexp_replace(unquoted, _PADDING, ""), "\n")
    return when(line.rlike(_SIMPLE_LINE), split(replace(line, '"'), ";")).otherwise(
        fields
    )


def _count_occurrences(text: Column, ascii_char: str) -> Column:
    return octet_length(text) - octet_length(replace(text, ascii_char))


def has_balanced_quotes(line: Column) -> Column:
    """Check whether the line contains an even number of double quotes."""
    return _count_occurrences(line, '"') % 2 == 0


def line_count(text: Column) -> Column:
    """Count all lines, including blank ones, as the number of line feeds plus one."""
    return _count_occurrences(text, "\n") + 1


def quote(field: Column) -> Column:
    """Wrap the field in double quotes, escaping embedded quotes by doubling them."""
    return concat(lit('"'), replace(field, '"', '""'), lit('"'))


def join_fields(fields: Column) -> Column:
    """Join an array of fields into a delimited line, quoting only where needed."""

    def quote_if_needed(field: Column) -> Column:
        return when(field.contains(";") | field.contains('"'), quote(field)).otherwise(
            field
        )

    return array_join(transform(fields, quote_if_needed), ";")
