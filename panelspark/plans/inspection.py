"""Inspection and profiling of delivered files and staged lines before downstream processing."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import extracts, inspection
from panelspark.plans import inputs
from panelspark.sources.tables import read_table


def _current_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.repartition_texts(
        extracts.filter_measure_files(inputs.current_files(spark, data_dir))
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each CSV file with its measure, month, size and eligibility for loading.

    Values come from the latest delivery of each file name. ``status`` is ``ready``, ``empty`` or
    ``undated``.
    """
    return inspection.file_manifest(read_table(spark, data_dir, "extract_files"))


def parse_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of all deliveries, tolerating ragged rows and malformed quoting.

    A line may be malformed if its quotes are not ``balanced`` or its field count differs from
    ``header_width``.
    """
    chunks = extracts.split_large_files(read_table(spark, data_dir, "extract_files"))
    return inspection.parse_delivery_lines(extracts.repartition_texts(chunks))


def header_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the role of each column in each delivery from its header."""
    return inspection.header_roles(inputs.deliveries(spark, data_dir))


def stacked_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the lines of all current extracts into one table of strings, even if headers differ.

    Period, label, code and total each have a column. ``categories`` maps each remaining header to
    its field value.
    """
    return inspection.stack_extracts(_current_extracts(spark, data_dir))


def union_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness after each measure's extracts are unioned by column name.

    Lines from files that lack a column count toward its ``null_rows``. No-activity cells count as
    populated, and also toward ``dash_rows``.
    """
    return inspection.profile_columns(_current_extracts(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the first raw lines of each measure's combined extracts."""
    return inspection.preview_lines(read_table(spark, data_dir, "extract_files"), count)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staged lines before and after cleaning: size, cardinality, missing data, months."""
    return inspection.dataset_profile(inputs.staged_lines(spark, data_dir))
