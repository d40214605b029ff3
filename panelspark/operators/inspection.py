"""Manifests, previews and completeness profiles for source files and staged rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    first,
    flatten,
    get,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from panelspark.domain import FILE_PREFIX, NO_ACTIVITY_MARKER, MEASURES
from panelspark.functions.delimited import (
    data_line_count,
    has_data_line,
    has_balanced_quotes,
    split_fields,
    text_lines,
)
from panelspark.functions.file_names import (
    is_csv,
    has_date_suffix,
    name_measure,
    parse_file_period,
)
from panelspark.functions.labels import label_code, label_name
from panelspark.functions.numbers import sum_or_zero
from panelspark.functions.periods import parse_period, period_label
from panelspark.operators import cleaning, extracts
from panelspark.operators.ordering import with_row_numbers
from panelspark.operators.scaling import evaluate_once, top_per_group


def _load_status() -> Column:
    """Return ``ready`` for a loadable file, otherwise the first reason it would be skipped."""
    return (
        when(~is_csv(col("file_name")), "not_csv")
        .when(~has_date_suffix(col("file_name")), "undated")
        .when(col("data_lines") == 0, "empty")
        .otherwise("ready")
    )


def file_manifest(deliveries: DataFrame) -> DataFrame:
    """Return one row per CSV file name with its latest delivery, position by name and status."""
    name, text = col("file_name"), col("csv_text")
    delivery_stats = deliveries.filter(is_csv(name)).select(
        name,
        *extracts.DELIVERY_ORDER,
        octet_length(text).cast("bigint").alias("size_bytes"),
        data_line_count(text).cast("bigint").alias("data_lines"),
    )
    files = delivery_stats.groupBy(name).agg(
        count("*").alias("deliveries"),
        F.max(struct(*extracts.DELIVERY_ORDER, "size_bytes", "data_lines")).alias(
            "current"
        ),
    )
    manifest = with_row_numbers(files, ["file_name"]).select(
        name,
        col("position").alias("load_order"),
        "deliveries",
        "current.file_id",
        "current.size_bytes",
        "current.data_lines",
        name_measure(name).alias("measure_name"),
    )
    return manifest.withColumns(parse_file_period(name)).withColumn(
        "status", _load_status()
    )


def parse_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Parse each data line into fields, without padding or truncating.

    ``header_width`` and ``balanced`` allow malformed lines to be detected.
    """
    return extracts.explode_data_lines(extracts.with_headers(deliveries)).select(
        "file_id",
        "line_no",
        "fields",
        size("header").alias("header_width"),
        has_balanced_quotes(col("line")).alias("balanced"),
    )


def header_roles(deliveries: DataFrame) -> DataFrame:
    """Return one row per header field with its role.

    ``analysis_label`` marks the first field that contains ``unic``. That looser rule for the label
    column can match a code column or even a category, and the flag shows where it would.
    """
    loose_label_index = extracts.first_header_index("(?i)unic")
    files = extracts.with_layout(deliveries).withColumn("loose_at", loose_label_index)
    index, name = col("at"), col("header_name")
    return files.select("*", posexplode("header").alias("at", "header_name")).select(
        "file_id",
        (index + 1).alias("col_no"),
        name,
        extracts.column_role(name, index).alias("col_role"),
        index.eqNullSafe(col("loose_at")).alias("analysis_label"),
    )


def _distinct_headers() -> Column:
    """Return the header with blanks and duplicates set to null, keeping first occurrences."""

    def keep_first_occurrence(name: Column, index: Column) -> Column:
        return when((name != "") & (array_position("header", name) == index + 1), name)

    return transform("header", keep_first_occurrence)


def stack_extracts(files: DataFrame) -> DataFrame:
    """Union the data lines of :func:`extracts.filter_measure_files`, tolerating header drift.

    Values remain strings. Period, label, code and total are resolved by role, regardless of header
    spelling. ``categories`` maps the exact header of each other column to the line's field; for
    duplicate headers, the first occurrence is used.
    """
    category_headers = extracts.headers_in_role("category")
    layouts = evaluate_once(extracts.with_layout(files), named=category_headers)
    layouts = evaluate_once(layouts, names=array_distinct(array_compact("named")))
    indices = transform(
        "names", lambda name: (array_position("named", name) - 1).cast("int")
    )
    lines = extracts.explode_data_lines(evaluate_once(layouts, places=indices))
    values = transform("places", lambda index: get("fields", index))
    return lines.select(
        col("file_name").alias("source_file"),
        "line_no",
        "measure_name",
        extracts.field_in_role("period").alias("period_label"),
        extracts.field_in_role("label").alias("entity_label"),
        extracts.field_in_role("code").alias("entity_code"),
        extracts.field_in_role("total").alias("raw_total"),
        map_from_arrays("names", values).alias("categories"),
    )


def pivot_categories(stacked: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot the selected categories into columns; ``columns`` maps output name to header."""
    if conflicts := {name.lower() for name in columns} & set(stacked.columns):
        raise ValueError(
            f"choose other names than {sorted(conflicts)} for the categories"
        )
    category_columns = {
        name: col("categories")[header] for name, header in columns.items()
    }
    return stacked.withColumns(category_columns).drop("categories")


def profile_columns(files: DataFrame) -> DataFrame:
    """Profile column completeness per ``measure_name``, as if its files were unioned by name."""
    # Append an unnamed sentinel column to every file to count the measure's lines in the same pass.
    columns = array_append(_distinct_headers(), "")
    lines = extracts.explode_lines(
        extracts.with_headers(files).withColumn("columns", columns)
    )
    is_data = extracts.is_data_line()
    raw = col("raw_value")
    counts = (
        extracts.explode_cells(lines, "columns")
        .groupBy("measure_name", "column_name")
        .agg(
            count_if(~is_data).alias("files"),
            count_if(is_data & (raw != "")).alias("filled_rows"),
            count_if(is_data & (raw == NO_ACTIVITY_MARKER)).alias("dash_rows"),
            count_if(is_data).alias("lines"),
        )
    )
    total_lines = F.max("lines").over(Window.partitionBy("measure_name"))
    profile = counts.withColumn("null_rows", total_lines - col("filled_rows"))
    return profile.filter(col("column_name") != "").drop("lines")


def preview_lines(
    deliveries: DataFrame, limit: int = 3, prefix: str = FILE_PREFIX
) -> DataFrame:
    """Return each measure's first data lines from its latest deliveries, in file name order."""
    metadata = extracts.filter_measure_files(deliveries, prefix).select(
        "file_name",
        "measure_name",
        *extracts.DELIVERY_ORDER,
        has_data_line(col("csv_text")).alias("has_data"),
    )
    non_empty = extracts.get_latest_deliveries(metadata).filter("has_data")
    first_files = top_per_group(non_empty, ["measure_name"], ["file_name"], limit)
    # Only the selected files, at most ``limit`` per measure, are split into lines.
    selected = deliveries.join(
        broadcast(first_files.select("file_id", "measure_name")), "file_id"
    )
    first_lines = top_per_group(
        extracts.explode_data_lines(selected),
        ["measure_name"],
        ["file_name", "line_no"],
        limit,
        "row_no",
    )
    return first_lines.select(
        "measure_name", "row_no", "file_name", "line_no", "fields"
    )


def summarize_files(listing: DataFrame, files: DataFrame, limit: int = 3) -> DataFrame:
    """Return the status, header, data line count and first data lines of each file in ``listing``.

    ``files`` holds the file contents, whole or in chunks.
    """
    offset = extracts.line_offset(files)
    name = col("file_name")
    chunks = evaluate_once(files, lines=text_lines(col("csv_text")))
    first_lines = when(
        offset < limit, transform(F.slice("lines", 1, limit + 1), split_fields)
    )
    # Count the lines here to keep them out of the sort that grouping needs in a task with many files.
    num_data_lines = greatest(size("lines") - 1, lit(0))
    chunks = evaluate_once(chunks, opening=first_lines, data_lines=num_data_lines)
    preview = struct(
        offset.alias("offset"), F.slice("opening", 2, limit).alias("lines")
    )
    contents = chunks.groupBy(name).agg(
        first(get("opening", 0), ignorenulls=True).alias("header"),
        F.sum("data_lines").alias("data_lines"),
        sort_array(collect_list(when(offset < limit, preview))).alias("shown"),
    )
    return listing.join(contents, "file_name").select(
        name,
        "size_bytes",
        _load_status().alias("status"),
        coalesce("header", array()).alias("header"),
        "data_lines",
        F.slice(flatten("shown.lines"), 1, limit).alias("preview"),
    )


def dataset_profile(staged: DataFrame) -> DataFrame:
    """Return each measure's raw row count and summary statistics for its clean rows."""
    label = col("entity_label")
    is_clean = col("clean")
    measure_rows = staged.filter(col("measure_name").isin(*MEASURES))
    labels = measure_rows.groupBy("measure_name", "period_label", label).agg(
        count("*").alias("rows")
    )
    parsed_labels = evaluate_once(labels, clean=cleaning.is_clean()).withColumns(
        {
            "name": when(is_clean, label_name(label)),
            "code": when(is_clean, label_code(label)),
            "month": when(is_clean, parse_period(col("period_label"))),
        }
    )
    row_stats = parsed_labels.groupBy("measure_name").agg(
        F.sum("rows").alias("raw_rows"),
        sum_or_zero("rows", is_clean).alias("clean_rows"),
        count_distinct("name").alias("entity_names"),
        count_distinct("code").alias("entity_codes"),
        sum_or_zero("rows", is_clean & isnull("name")).alias("null_names"),
        sum_or_zero("rows", is_clean & isnull("code")).alias("null_codes"),
        transform(sort_array(collect_set("month")), period_label).alias("periods"),
    )
    cell_stats = (
        cleaning.unpivot_cells(staged)
        .groupBy("measure_name")
        .agg(
            count_distinct("category").alias("categories"),
            count_if(isnull("value_or_null")).alias("idle_cells"),
        )
    )
    return row_stats.join(cell_stats, "measure_name", "left").select(
        "measure_name",
        "raw_rows",
        "clean_rows",
        coalesce("categories", lit(0)).alias("categories"),
        "entity_names",
        "entity_codes",
        "null_names",
        "null_codes",
        coalesce("idle_cells", lit(0)).alias("idle_cells"),
        "periods",
    )
