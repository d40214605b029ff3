"""Shared readers that prepare the input tables for the query plans."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import cleaning, extracts, facts
from panelspark.operators.scaling import repartition_if_small
from panelspark.sources.tables import read_table


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all saved pages, repartitioning if needed so that parsing uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, "result_pages"))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all file deliveries, including superseded ones, partitioned for parallel parsing."""
    return repartition_if_small(read_table(spark, data_dir, "extract_files"))


def current_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery of each CSV file, one row per file."""
    return extracts.drop_superseded_deliveries(
        read_table(spark, data_dir, "extract_files")
    )


def current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery of each CSV file, with large files split into chunks."""
    return extracts.split_large_files(current_whole_files(spark, data_dir))


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged extract lines, already split into string fields."""
    return read_table(spark, data_dir, "wide_rows")


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned staged lines with their supplied totals."""
    return cleaning.get_clean_rows(staged_lines(spark, data_dir))


def stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full long-format fact table, including marginal totals and invalid months."""
    return read_table(spark, data_dir, "production")


def detail_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail-level facts, which are safe to aggregate."""
    return facts.filter_detail_rows(stored_facts(spark, data_dir))


def coded_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail-level facts that have an entity code."""
    return facts.filter_coded_rows(stored_facts(spark, data_dir))
