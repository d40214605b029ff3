"""Extract delimited text from saved HTML result pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    posexplode,
    substring,
    transform,
    when,
)

from panelspark.domain import MEASURE_HEADER, PERIOD_HEADER
from panelspark.functions.delimited import BYTE_ORDER_MARK, join_fields, line_count
from panelspark.functions.markup import extract_page_parts
from panelspark.functions.periods import period_label
from panelspark.functions.text import replace, trim
from panelspark.operators.scaling import evaluate_once

EXCERPT_LENGTH = 300


def _clean_cells(row: Column) -> Column:
    return transform(row, lambda cell: trim(replace(cell, "\n", " ")))


def with_payloads(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with its ``payload`` and validation columns.

    The payload is the first ``pre`` if it contains a ``;``, else the body text if that does, else
    the largest table as delimited lines; ``method`` records which. ``reason`` is null for a valid
    page, ``no_content`` for one without ``pre`` or ``table`` (with an ``excerpt`` of its body
    text), and ``no_data`` when the payload has fewer than two lines.
    """
    pre = col("parts.pre")
    body = col("parts.body")
    table = col("parts.table")
    no_content = pre.isNull() & table.isNull()
    method = (
        when(no_content, None)
        .when(pre.contains(";"), "pre")
        .when(body.contains(";"), "body")
        .when(table.isNotNull(), "table")
    )
    table_lines = transform(table, lambda row: join_fields(_clean_cells(row)))
    selected_payload = (
        when(method == "pre", trim(pre))
        .when(method == "body", trim(body))
        .when(method == "table", array_join(table_lines, "\n"))
    )
    parsed = evaluate_once(pages, parts=extract_page_parts(col("html"))).drop("html")
    payload = col("payload")
    is_multiline = payload.contains("\n")
    reason = (
        when(no_content, "no_content").when(is_multiline, None).otherwise("no_data")
    )
    validation = {
        "line_count": line_count(payload),
        "reason": reason,
        "excerpt": when(no_content, substring(trim(body), 1, EXCERPT_LENGTH)),
    }
    return (
        evaluate_once(parsed, method=method, payload=selected_payload)
        .withColumns(validation)
        .drop("parts")
    )


def extract_largest_table_rows(pages: DataFrame) -> DataFrame:
    """Explode each page's largest table into rows, each with its ``cells`` and ``csv_line``."""
    table = extract_page_parts(col("html"))["table"]
    rows = pages.select("page_id", posexplode(table).alias("at", "row"))
    cleaned = rows.select(
        "page_id",
        (col("at") + 1).alias("row_no"),
        _clean_cells(col("row")).alias("cells"),
    )
    return cleaned.withColumn("csv_line", join_fields(col("cells")))


def prefix_payload_lines(
    payload: Column, period_start: Column, measure_name: Column
) -> Column:
    """Build an extract's text by prepending period and measure fields to every payload line."""
    line_prefix = concat(
        lit("\n"), period_label(period_start), lit(";"), measure_name, lit(";")
    )
    header_prefix = lit(f"{BYTE_ORDER_MARK}{PERIOD_HEADER};{MEASURE_HEADER};")
    return concat(header_prefix, F.replace(payload, lit("\n"), line_prefix))
