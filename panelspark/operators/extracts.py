"""Parse whole files into lines and cells, using each file's own header.

Headers drift between files, so categories are unpivoted into rows and nothing downstream depends
on an inferred schema. File contents are parsed in the partition that reads them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode_outer,
    get,
    isnotnull,
    lit,
    nullif,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from panelspark.domain import (
    FILE_PREFIX,
    HEADER_LINE,
    MEASURE_HEADER,
    PERIOD_HEADER,
    TOTAL,
)
from panelspark.functions.delimited import header_line, split_fields, text_lines
from panelspark.functions.file_names import prefix_measure
from panelspark.operators.scaling import (
    broadcast_if_small,
    evaluate_once,
    is_small_input,
    repartition_if_small,
    top_per_group,
)

# Patterns that identify the descriptive columns; each role is assigned to the first match.
ROLE_PATTERNS = {
    "period": rf"(?i)^{PERIOD_HEADER}\z",
    "measure": rf"(?i)^{MEASURE_HEADER}\z",
    "label": r"(?is)^(?=.*?munic)(?!.*(?:cod|uf|ibge))",
    "code": r"(?is)^(?>.*?cod).*mun|ibge|^codigo\z",
}
# Prefilter: matches every header that matches a role pattern, but very few categories.
_ANY_ROLE_PATTERN = rf"(?i)mun|ibge|^(?:{PERIOD_HEADER}|{MEASURE_HEADER}|codigo)"
DELIVERY_ORDER = ["modified_at", "file_id"]


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name, i.e. the current state of the folder.

    All input columns are shuffled; :func:`drop_superseded_deliveries` avoids shuffling the text.
    """
    newest_first = [desc(name) for name in DELIVERY_ORDER]
    return top_per_group(deliveries, ["file_name"], newest_first, 1).drop("rank_no")


def drop_superseded_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop the few superseded deliveries with an anti join, identifying them from metadata only.

    Small inputs use :func:`get_latest_deliveries`, which gives the same result, because the extra
    job would cost more than the shuffle it saves.
    """
    if is_small_input(deliveries):
        return get_latest_deliveries(deliveries)
    sort_key = struct(*DELIVERY_ORDER)
    metadata = deliveries.select("file_name", *DELIVERY_ORDER)
    file_stats = metadata.groupBy("file_name").agg(
        F.max(sort_key).alias("latest"), count("*").alias("n")
    )
    superseded = metadata.join(file_stats.filter("n > 1"), "file_name").filter(
        sort_key < col("latest")
    )
    return deliveries.join(
        broadcast_if_small(superseded.select("file_id")), "file_id", "left_anti"
    )


def split_large_files(
    files: DataFrame, whole_bytes: int = 1 << 20, piece_lines: int = 1024
) -> DataFrame:
    """Split files larger than ``whole_bytes`` into chunks that can be parsed in parallel.

    Every chunk starts with the header, and ``line_offset`` counts the data lines before the chunk.
    """
    text = col("csv_text")
    offset = col("line_offset")
    with_lines = files.withColumn(
        "_lines", when(octet_length(text) > whole_bytes, text_lines(text))
    )
    max_offset = size("_lines") - 2
    offsets = when(max_offset >= 0, sequence(lit(0), max_offset, lit(piece_lines)))
    chunk_text = concat_ws(
        "\r\n", get("_lines", 0), F.slice("_lines", offset + 2, piece_lines)
    )
    chunks = with_lines.withColumn("line_offset", explode_outer(offsets))
    return chunks.withColumn(
        "csv_text", when(offset >= 0, chunk_text).otherwise(text)
    ).drop("_lines")


def repartition_texts(files: DataFrame) -> DataFrame:
    """Repartition file contents so that parsing uses all cores.

    For large inputs, only the chunks after the first of each split file are shuffled.
    """
    if is_small_input(files) or "line_offset" not in files.columns:
        return repartition_if_small(files)
    later_chunks = files.filter(col("line_offset") > 0)
    if later_chunks.isEmpty():
        return files
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    repartitioned = later_chunks.repartition(num_partitions, "file_name", "line_offset")
    return files.filter(line_offset(files) == 0).unionByName(repartitioned)


def filter_measure_files(files: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Keep files named ``{prefix}_{measure}_*.csv`` and add their ``measure_name``."""
    with_measure = files.withColumn(
        "measure_name", prefix_measure(col("file_name"), prefix)
    )
    return with_measure.filter(col("measure_name").isNotNull())


def with_headers(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` fields; the array is empty for a file without lines."""
    line = col("_header_line")
    header = when(line != "", split_fields(line)).otherwise(array())
    with_line = files.withColumn("_header_line", header_line(col("csv_text")))
    return evaluate_once(with_line, header=header).drop("_header_line")


def first_header_index(pattern: str, candidates_col: str = "header") -> Column:
    """Return the zero-based index of the first ``header`` field matching ``pattern``, or null."""
    matches = F.filter(candidates_col, lambda name: name.rlike(pattern))
    return (array_position("header", get(matches, 0)) - 1).cast("int")


def with_layout(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` and the index of each role's first column as ``{role}_at``."""
    candidates = F.filter("header", lambda name: name.rlike(_ANY_ROLE_PATTERN))
    indexes = {
        f"{role}_at": first_header_index(pattern, "_likely")
        for role, pattern in ROLE_PATTERNS.items()
    }
    indexes["total_at"] = (array_position("header", TOTAL) - 1).cast("int")
    with_candidates = with_headers(files).withColumn("_likely", candidates)
    return evaluate_once(with_candidates, **indexes).drop("_likely")


def column_role(name: Column, index: Column) -> Column:
    """Classify a header as a :data:`ROLE_PATTERNS` role, ``blank``, ``total`` or ``category``."""
    descriptive_roles = (
        when(index == col(f"{role}_at"), role) for role in ROLE_PATTERNS
    )
    fallback = (
        when(name == "", "blank").when(name == TOTAL, "total").otherwise("category")
    )
    return coalesce(*descriptive_roles, fallback)


def headers_in_role(*roles: str) -> Column:
    """Return the header array, replacing fields that have none of the given roles with null."""
    return transform(
        "header", lambda name, index: when(column_role(name, index).isin(*roles), name)
    )


def field_in_role(role: str) -> Column:
    """Return a line's field in the role's first column; null if the column or field is missing."""
    return get("fields", col(f"{role}_at"))


def has_label_column() -> Column:
    """Return whether a file has an entity label column."""
    return isnotnull("label_at")


def is_data_line() -> Column:
    """Return whether a line comes after the header."""
    return col("line_no") > HEADER_LINE


def line_offset(files: DataFrame) -> Column:
    """Return the number of data lines before a chunk; 0 for a first chunk or an unsplit file."""
    return coalesce("line_offset", lit(0)) if "line_offset" in files.columns else lit(0)


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per non-blank ``line``, with its ``line_no``.

    Data lines are also split into ``fields``. Even an empty file has a line 0, so that row can
    represent the file.
    """
    # Whole-stage codegen buffers all output of an input row. The lambda in ``text_lines`` excludes
    # this generator from codegen, so only one line's cells are buffered instead of a whole file's.
    numbered = posexplode_outer(text_lines(col("csv_text"))).alias("line_no", "line")
    lines = (
        files.select("*", numbered).drop("csv_text").fillna({"line_no": HEADER_LINE})
    )
    offset = line_offset(files)
    lines = lines.filter(is_data_line() | (offset == 0))
    lines = lines.withColumn("line_no", col("line_no") + offset)
    return evaluate_once(lines, fields=when(is_data_line(), split_fields(col("line"))))


def explode_data_lines(files: DataFrame) -> DataFrame:
    """Explode files into the lines after the header, numbered from 1."""
    return explode_lines(files).filter(is_data_line())


def explode_cells(lines: DataFrame, columns: Column | str) -> DataFrame:
    """Unpivot lines into one row per non-null entry of ``columns``, a header-aligned array.

    Adds ``col_no``, ``column_name`` and ``raw_value``, which is null where the line is too short.
    """
    cells = lines.select("*", posexplode(columns).alias("_at", "column_name"))
    cell_cols = {"col_no": col("_at") + 1, "raw_value": get("fields", col("_at"))}
    return (
        cells.filter(col("column_name").isNotNull()).withColumns(cell_cols).drop("_at")
    )


def build_staged_rows(files: DataFrame, *, every_line: bool = False) -> DataFrame:
    """Build staged rows from the data lines of files returned by :func:`filter_measure_files`.

    A file without a label column yields only its line 0, which has no period and is never clean.
    With ``every_line``, all lines of all files are returned and line 0 holds the file's
    ``headings``. The period is still null for files without a label column.
    """
    layouts = with_layout(files).withColumn("category", headers_in_role("category"))
    lines = explode_lines(layouts).filter(
        lit(every_line) | (is_data_line() == has_label_column())
    )
    headings = struct(has_label_column().alias("labelled"), "header", "category")
    cells = arrays_zip("category", col("fields").alias("raw_value"))
    return evaluate_once(lines, cells=cells).select(
        col("file_name").alias("source_file"),
        "line_no",
        when(has_label_column(), field_in_role("period")).alias("period_label"),
        "measure_name",
        nullif(field_in_role("label"), lit("")).alias("entity_label"),
        F.filter("cells", lambda cell: cell["category"].isNotNull()).alias("cells"),
        field_in_role("total").alias("raw_total"),
        *[when(~is_data_line(), headings).alias("headings")] * every_line,
    )
