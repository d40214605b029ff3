"""Load CSV extracts into the fact table, replacing existing rows by source file."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    when,
)

from panelspark.domain import FILE_PREFIX, FIRST_MONTH, LAST_MONTH, LOADED
from panelspark.functions.file_names import is_csv, escape_file_name, parse_file_period
from panelspark.functions.numbers import sum_or_zero
from panelspark.jobs.extraction import extract_pages
from panelspark.jobs.serving import refresh_views
from panelspark.operators.extracts import split_large_files, line_offset
from panelspark.operators.facts import (
    MONTH_KEYS,
    nullable_measure_sums,
    value_checksum,
    with_defaults,
)
from panelspark.operators.loading import STANDARD_RULES, LoadRules, fact_rows
from panelspark.operators.scaling import repartition_with_salt
from panelspark.operators.views import rollup_audit_counts
from panelspark.sources.facts import FACT, FILE, REJECT, FactTable
from panelspark.sources.folder import read_folder


class LoadReport(NamedTuple):
    """Load result: one row per file in ``files``, and the rejected records in ``rejects``."""

    files: DataFrame
    rejects: DataFrame

    def loaded(self) -> DataFrame:
        """Return the files that were loaded successfully."""
        return self.files.filter(col("status") == LOADED)

    def skipped(self) -> DataFrame:
        """Return the skipped files, with the reason in ``status``."""
        return self.files.filter(col("status") != LOADED).select("file_name", "status")

    def audit(self) -> DataFrame:
        """Return loaded row counts per file, per period and overall."""
        column_mapping = {"file_name": "source_file", "rows_loaded": "fact_rows"}
        return rollup_audit_counts(self.loaded().withColumnsRenamed(column_mapping))


def load_folder(
    folder: str,
    table: FactTable,
    rules: LoadRules = STANDARD_RULES,
    since: datetime | None = None,
) -> LoadReport:
    """Load a folder's ``*.csv`` files, optionally only those modified ``since`` a timestamp.

    Does nothing if the folder is empty or missing.
    """
    files_df = read_folder(table.spark, folder, since)
    if files_df.isEmpty():
        return LoadReport(table.load_log.read().limit(0), table.rejects().limit(0))
    return load_files(files_df, table, rules)


def load_files(
    files_df: DataFrame, table: FactTable, rules: LoadRules = STANDARD_RULES
) -> LoadReport:
    """Run :func:`store_files` and upsert each file's status and metrics into the load log."""
    written_df = store_files(files_df, table, rules)
    kind = col("kind")
    metrics_df = written_df.groupBy(
        col("source_file").alias("file_name"), "period_label"
    ).agg(
        count_if((kind == REJECT) & isnull("col_no")).alias("bad_lines"),
        count_if((kind == REJECT) & isnotnull("col_no")).alias("bad_cells"),
        count_if(kind == FACT).alias("rows_loaded"),
        value_checksum().alias("value_sum"),
    )
    status_df = written_df.filter(kind == FILE).select(
        col("source_file").alias("file_name"), col("reason").alias("status")
    )
    log_df = table.load_log.upsert(status_df.join(metrics_df, "file_name"))
    return LoadReport(log_df, written_df.filter(kind == REJECT).drop("kind"))


def store_files(
    files_df: DataFrame, table: FactTable, rules: LoadRules = STANDARD_RULES
) -> DataFrame:
    """Parse each file (``file_name``, ``csv_text``) using its own header and write the facts.

    Creates the table if it does not exist. All files are replaced in one commit; skipped files
    keep their existing rows. New rows get an id, the default source and the load timestamp.
    Invalid lines and cells go to the table's rejects. Returns all written rows.
    """
    file_name = col("file_name")
    offset = line_offset(files_df).alias("line_offset")
    csv_df = files_df.filter(is_csv(file_name)).select(file_name, "csv_text", offset)
    # Repartition by month before parsing, since raw text is far smaller than the parsed cells.
    # Chunks of a large file are spread across tasks.
    partitioned_df = repartition_with_salt(
        csv_df.withColumns(parse_file_period(file_name)),
        [*MONTH_KEYS, "line_offset"],
        "file_name",
    )
    parsed_df = fact_rows(partitioned_df.sortWithinPartitions(*MONTH_KEYS), rules)
    written_df = table.replace_files(with_defaults(parsed_df))
    refresh_views(table)
    return written_df


def reload_files(
    files_df: DataFrame, table: FactTable, rules: LoadRules = STANDARD_RULES
) -> DataFrame:
    """Load files into a populated table and compare row counts per source file before and after.

    ``action`` is ``replaced``, ``inserted`` or ``kept``; ``qty`` and ``amount`` are the new sums.
    """
    before_df = table.read().groupBy("source_file").agg(count("*").alias("rows_before"))
    loaded_df = load_files(files_df, table, rules).loaded()
    rows_after = count("*").alias("rows_after")
    after_df = (
        table.read().groupBy("source_file").agg(rows_after, *nullable_measure_sums())
    )
    action = (
        when(count("rows_before") == 0, "inserted")
        .when(count("status") > 0, "replaced")
        .otherwise("kept")
    )
    changes_df = (
        loaded_df.select(col("file_name").alias("source_file"), "status")
        .unionByName(before_df, allowMissingColumns=True)
        .unionByName(after_df, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            action.alias("action"),
            sum_or_zero("rows_before").alias("rows_before"),
            sum_or_zero("rows_after").alias("rows_after"),
            *nullable_measure_sums(),
        )
    )
    return changes_df.filter(greatest("rows_before", "rows_after") > 0)


def extract_and_load(
    areas_df: DataFrame,
    pages_df: DataFrame,
    folder: str,
    table: FactTable,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
    *,
    delivered: DataFrame | None = None,
    rules: LoadRules = STANDARD_RULES,
    prefix: str = FILE_PREFIX,
) -> DataFrame:
    """Extract the files missing from ``folder``, load the folder, and audit the table per period.

    ``delivered`` holds additional files to treat as part of the folder. Safe to rerun after an
    interruption: completed extracts are skipped and loaded files are replaced, not duplicated.
    """
    extracted_df = extract_pages(
        areas_df,
        pages_df,
        folder,
        first_month,
        last_month,
        delivered=delivered,
        prefix=prefix,
    )
    files_df = read_folder(table.spark, folder)
    if delivered is not None:
        folder_only_df = files_df.join(delivered, "file_name", "left_anti")
        # Defer splitting large files until here: selecting chunk names forces a read of their text.
        chunks_df = (
            delivered
            if "line_offset" in delivered.columns
            else split_large_files(delivered)
        )
        files_df = chunks_df.unionByName(folder_only_df, allowMissingColumns=True)
    load_files(files_df, table, rules)

    saved_df = extracted_df.filter(col("status") == "saved")
    new_files_df = saved_df.select(
        escape_file_name(col("file_name")).alias("file_name")
    )
    return (
        table.read()
        .groupBy("period_label", "source_file")
        .agg(count("*").alias("fact_rows"), *nullable_measure_sums())
        .join(new_files_df, col("source_file") == col("file_name"), "left")
        .groupBy("period_label")
        .agg(
            count("source_file").alias("files"),
            count("file_name").alias("new_files"),
            F.sum("fact_rows").alias("fact_rows"),
            *nullable_measure_sums(),
        )
    )
