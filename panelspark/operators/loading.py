"""Parse files into fact rows, using load rules that range from verbatim to strict."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, size, when

from panelspark.domain import (
    AMOUNT,
    NO_ACTIVITY_MARKER,
    LOADED,
    QUANTITY,
    UNKNOWN_MEASURE,
)
from panelspark.functions.delimited import has_data_line, has_balanced_quotes
from panelspark.functions.file_names import name_measure, parse_file_period
from panelspark.functions.labels import is_footer, label_code, label_name
from panelspark.functions.numbers import is_fractional, parse_number
from panelspark.operators import extracts
from panelspark.operators.scaling import evaluate_once


@dataclass(frozen=True)
class LoadRules:
    """Parsing and validation options for a load. Fractional quantities are always rejected.

    Attributes:
        keep_margins: also store the ``Total`` column and footers, which makes sums count each
            value four times.
        split_labels: store a label's code and name separately.
        strict: reject files with an invalid month, an unknown measure or no label column, lines
            that do not match their header, and non-numeric cells other than blanks and the
            no-activity marker.
    """

    keep_margins: bool = False
    split_labels: bool = True
    strict: bool = False


STANDARD_RULES = LoadRules()
VERBATIM_RULES = LoadRules(keep_margins=True, split_labels=False)
STRICT_RULES = LoadRules(strict=True)


def classify_files(files: DataFrame, rules: LoadRules) -> DataFrame:
    """Add the measure and month from the file name, and ``status``: ``loaded`` or a skip reason.

    Strict rules require the layout columns; other rules do not parse the header.
    """
    name = col("file_name")
    strict = lit(rules.strict)
    is_label_missing = ~extracts.has_label_column() if rules.strict else lit(False)
    status = (
        when(col("period_label").isNull(), "undated")
        .when(strict & ~col("ref_month").between(1, 12), "bad_month")
        .when(strict & (col("measure_name") == UNKNOWN_MEASURE), "unknown_measure")
        .when(~has_data_line(col("csv_text")), "empty")
        .when(is_label_missing, "no_label_column")
        .otherwise(LOADED)
    )
    metadata_columns = {"measure_name": name_measure(name), **parse_file_period(name)}
    return files.withColumns(metadata_columns).withColumn("status", status)


def _line_rejection_reason(rules: LoadRules) -> Column:
    """Return a line's rejection reason, or null if it is valid. Line 0 gets the file status."""
    strict = lit(rules.strict)
    return (
        when(~extracts.is_data_line(), col("status"))
        .when(strict & ~has_balanced_quotes(col("line")), "unbalanced_quotes")
        .when(strict & (size("fields") != size("header")), "wrong_field_count")
    )


def _entity_columns(rules: LoadRules) -> dict[str, Column]:
    label = extracts.field_in_role("label")
    code = extracts.field_in_role("code")
    if not rules.split_labels:
        return {"entity_name": label, "entity_code": code}
    return {
        "entity_name": label_name(label),
        "entity_code": coalesce(label_code(label), nullif(code, lit(""))),
    }


def fact_rows(files: DataFrame, rules: LoadRules) -> DataFrame:
    """Build one row per cell, per rejected line and per file in a single pass.

    Only valid facts have a null ``reason``. A file-level row has ``line_no`` 0 and the file status
    as its reason.
    """
    roles = ("category", "total") if rules.keep_margins else ("category",)
    layouts = classify_files(extracts.with_layout(files), rules)
    lines = extracts.explode_lines(
        layouts.withColumn("wanted", extracts.headers_in_role(*roles))
    )
    lines = lines.filter((col("status") == LOADED) | ~extracts.is_data_line())
    lines = evaluate_once(
        lines, verdict=_line_rejection_reason(rules), **_entity_columns(rules)
    )
    is_valid_line = col("verdict").isNull()
    if not rules.keep_margins:
        lines = lines.filter(
            ~is_valid_line | ~is_footer(extracts.field_in_role("label"))
        )

    # Rejected lines and file-level rows emit a single placeholder cell to carry their reason.
    cells = extracts.explode_cells(
        lines, when(is_valid_line, col("wanted")).otherwise(lit([""]))
    )
    raw = col("raw_value")
    value = col("value")
    measure = col("measure_name")
    reason = (
        when(~is_valid_line, col("verdict"))
        .when((measure == QUANTITY) & is_fractional(value), "fractional_quantity")
        .when(
            lit(rules.strict) & value.isNull() & ~raw.isin("", NO_ACTIVITY_MARKER),
            "not_a_number",
        )
    )
    validated = evaluate_once(cells, value=parse_number(raw)).withColumn(
        "reason", reason
    )
    is_fact = col("reason").isNull()
    return validated.select(
        col("file_name").alias("source_file"),
        "line_no",
        when(is_valid_line, col("col_no")).alias("col_no"),
        "period_label",
        # Non-fact rows are too few to be worth partitioning by month.
        when(is_fact, col("ref_year")).alias("ref_year"),
        when(is_fact, col("ref_month")).alias("ref_month"),
        "entity_name",
        "entity_code",
        when(is_valid_line, col("column_name")).alias("category"),
        when(is_fact & (measure == QUANTITY), value.cast("bigint")).alias("qty"),
        when(is_fact & (measure == AMOUNT), value).alias("amount"),
        "reason",
        when(~is_valid_line, col("line")).when(~is_fact, raw).alias("raw_text"),
    )
