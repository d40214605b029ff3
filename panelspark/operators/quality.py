"""Checks that find lost, repeated or altered figures before they reach a report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from panelspark.domain import SUM_TYPE
from panelspark.functions.delimited import has_data_line
from panelspark.functions.file_names import parse_file_period, series_name
from panelspark.functions.labels import is_footer
from panelspark.functions.numbers import (
    is_empty_cell,
    number_or_zero,
    parse_number,
    sum_or_zero,
)
from panelspark.operators import cleaning, extracts
from panelspark.operators.facts import MONTH_KEYS
from panelspark.operators.ordering import with_row_numbers
from panelspark.operators.scaling import broadcast_if_small
from panelspark.sources.workspace import materialize


def find_row_total_mismatches(staged: DataFrame) -> DataFrame:
    """The staged rows whose supplied total is not the sum of their cells."""
    supplied = number_or_zero(col("raw_total")).cast(SUM_TYPE)
    unreadable = F.filter(
        "cells.raw_value",
        lambda raw, at: isnull(get("numbers", at)) & ~is_empty_cell(raw),
    )
    differing = cleaning.with_parsed_cells(staged).filter(supplied != col("cell_sum"))
    return differing.select(
        "source_file",
        "line_no",
        "entity_label",
        supplied.alias("supplied"),
        "cell_sum",
        (supplied - col("cell_sum")).cast(SUM_TYPE).alias("difference"),
        greatest(size(unreadable), lit(0)).alias("unreadable_cells"),
    )


def _parse_cell_values(lines: DataFrame) -> DataFrame:
    """The lines' cells in their ``columns``, each with its number as ``value``."""
    cells = extracts.explode_cells(lines, "columns")
    return cells.withColumn("value", parse_number(col("raw_value")))


def find_footer_total_mismatches(files: DataFrame) -> DataFrame:
    """The columns whose figure in the file's last footer is not the sum of its other lines."""
    value_columns = extracts.headers_in_role("category", "total")
    lines = extracts.explode_data_lines(
        extracts.with_layout(files).withColumn("columns", value_columns)
    )
    marked = lines.withColumn("footer", is_footer(extracts.field_in_role("label")))
    cells = _parse_cell_values(marked)
    footer = col("footer")
    in_last_footer = max_by(coalesce("value", lit(0)), when(footer, col("line_no")))
    columns = cells.groupBy("file_name", "col_no", "column_name").agg(
        in_last_footer.cast(SUM_TYPE).alias("supplied"),
        sum_or_zero("value", ~footer).cast(SUM_TYPE).alias("line_sum"),
    )
    difference = (col("supplied") - col("line_sum")).cast(SUM_TYPE)
    return columns.filter(difference != 0).withColumn("difference", difference)


def detect_header_drift(deliveries: DataFrame) -> DataFrame:
    """The categories that a current file gained or lost against the one before it in its series."""
    dated = deliveries.withColumns(parse_file_period(col("file_name")))
    headers = extracts.with_layout(
        dated.filter(col("ref_month").between(1, 12))
    ).select(
        "file_name",
        *extracts.DELIVERY_ORDER,
        *MONTH_KEYS,
        (size("header") > 0).alias("has_header"),
        array_compact(extracts.headers_in_role("category")).alias("categories"),
    )
    # A series has one current file per month, so its window is small.
    series = Window.partitionBy(series_name(col("file_name"))).orderBy(*MONTH_KEYS)
    pairs = (
        extracts.get_latest_deliveries(headers)
        .filter("has_header")
        .withColumn("previous_file", lag("file_name").over(series))
        .withColumn("before", lag("categories").over(series))
    )
    added = array_except("categories", "before")
    dropped = array_except("before", "categories")
    kind = when(array_contains("categories", col("category")), "added").otherwise(
        "dropped"
    )
    changes = pairs.withColumn("category", explode(concat(added, dropped)))
    return changes.select(
        "file_name", "category", "previous_file", kind.alias("change_kind")
    )


def _pair_successive_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each delivery with data lines, and the one with data lines that it superseded."""
    filled = deliveries.filter(has_data_line(col("csv_text")))
    order = ["file_name", *extracts.DELIVERY_ORDER]
    ordered = with_row_numbers(materialize(filled.select(*order)), order)
    earlier = ordered.select(
        "file_name",
        (col("position") + 1).alias("position"),
        col("file_id").alias("previous_file_id"),
    )
    return ordered.join(earlier, ["file_name", "position"]).select(
        "file_id", "previous_file_id"
    )


def find_delivery_revisions(deliveries: DataFrame) -> DataFrame:
    """The sums per label and category that changed from one delivery of a file to the next.

    Only files delivered more than once are parsed. Both deliveries of a pair send their cells to
    the same groups, so the comparison needs no join.
    """
    pairs = _pair_successive_deliveries(deliveries)
    sides = pairs.withColumn("side_id", explode(array("file_id", "previous_file_id")))
    texts = extracts.split_large_files(
        deliveries.withColumnRenamed("file_id", "side_id")
    )
    texts = extracts.repartition_texts(texts)
    layouts = extracts.with_layout(texts.join(broadcast_if_small(sides), "side_id"))
    lines = extracts.explode_data_lines(
        layouts.withColumn("columns", extracts.headers_in_role("category"))
    )
    label = coalesce(extracts.field_in_role("label"), lit(""))
    cells = _parse_cell_values(
        lines.filter(~is_footer(label)).withColumn("entity_label", label)
    )
    is_new = col("side_id") == col("file_id")
    return (
        cells.withColumnRenamed("column_name", "category")
        .groupBy("file_id", "entity_label", "category", "file_name", "previous_file_id")
        .agg(
            sum_or_zero("value", ~is_new).cast(SUM_TYPE).alias("old_value"),
            sum_or_zero("value", is_new).cast(SUM_TYPE).alias("new_value"),
        )
        .filter(col("old_value") != col("new_value"))
    )


def find_duplicate_facts(facts: DataFrame) -> DataFrame:
    """The ``fact_id`` of each row whose content an earlier load of its file had stored already."""
    traced = facts.filter(isnotnull("source_file") & isnotnull("loaded_at"))
    files = traced.groupBy("source_file").agg(
        count_distinct("loaded_at").alias("loads")
    )
    reloaded = broadcast_if_small(files.filter("loads > 1").select("source_file"))
    content = struct(
        "source_file", "entity_code", "entity_name", "category", "qty", "amount"
    )
    suspects = traced.join(reloaded, "source_file")
    suspects = materialize(
        suspects.select("fact_id", "loaded_at", content.alias("content"))
    )
    firsts = suspects.groupBy("content").agg(F.min("loaded_at").alias("first_at"))
    placed = suspects.join(broadcast_if_small(firsts), "content")
    return placed.filter("loaded_at > first_at").select("fact_id")


def find_double_loaded_files(facts: DataFrame) -> DataFrame:
    """The files stored by several loads, and the rows and sums that later loads repeated."""
    traced = facts.filter(isnotnull("source_file") & isnotnull("loaded_at"))
    reloaded = broadcast_if_small(
        traced.groupBy("source_file")
        .agg(count_distinct("loaded_at").alias("loads"), count("*").alias("fact_rows"))
        .filter(col("loads") > 1)
    )
    content = [
        *reloaded.columns,
        "entity_code",
        "entity_name",
        "category",
        "qty",
        "amount",
    ]
    surplus = col("surplus")
    # The groupings cannot reuse the partitions of a null-safe join, so a hot file may be split.
    same_file = col("file").eqNullSafe(col("source_file"))
    return (
        traced.withColumnRenamed("source_file", "file")
        .join(reloaded, same_file)
        .groupBy(*content, "loaded_at")
        .agg(count("*").alias("copies"))
        .groupBy(*content)
        .agg((F.sum("copies") - min_by("copies", "loaded_at")).alias("surplus"))
        .groupBy(*reloaded.columns)
        .agg(
            F.sum(surplus).alias("surplus_rows"),
            sum_or_zero(surplus * col("qty")).alias("surplus_qty"),
            sum_or_zero(surplus * col("amount")).cast(SUM_TYPE).alias("surplus_amount"),
        )
    )
