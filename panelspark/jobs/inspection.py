"""Read-only inspection of a source folder before it is loaded."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelspark.functions.file_names import is_csv
from panelspark.operators.inspection import summarize_files
from panelspark.sources.folder import (
    MAX_WHOLE_FILE_BYTES,
    list_folder,
    read_files,
    create_small_file_session,
)


class FolderReport(NamedTuple):
    """Inspection result: one row per file in ``files``, and the CSV file count in ``csv_files``."""

    files: DataFrame
    csv_files: int


def inspect_folder(
    spark: SparkSession,
    folder: str,
    sample_lines: int = 3,
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> FolderReport:
    """List each file with its actual name, size, header and first ``sample_lines`` data lines.

    ``status`` is ``ready`` if the file can be loaded, and otherwise ``not_csv``, ``undated``
    or ``empty``.
    """
    listing_df = list_folder(spark, folder)
    contents_df = read_files(
        create_small_file_session(spark), folder, lit(True), whole_bytes
    )
    summary_df = summarize_files(listing_df, contents_df, sample_lines)
    return FolderReport(summary_df, listing_df.filter(is_csv(col("file_name"))).count())
