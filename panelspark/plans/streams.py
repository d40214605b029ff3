"""Streaming jobs that run until all available input is processed.

When rerun with the same ``output``, a job resumes from its checkpoint and reads only new files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size
from pyspark.sql.streaming import StreamingQuery

from panelspark.operators.facts import MONTH_KEYS
from panelspark.sources.facts import FactTable
from panelspark.sources.store import Table
from panelspark.sources.tables import stream_table
from panelspark.sources.workspace import resolve_output_folder
from panelspark.streaming import deliveries, lines, requests, summaries


def _run_stream_and_read(
    start_query: Callable[[DataFrame, str], StreamingQuery],
    stream: DataFrame,
    output: str | None,
) -> DataFrame:
    path = resolve_output_folder(stream.sparkSession, output)
    start_query(stream, path).awaitTermination()
    return Table(stream.sparkSession, path).read()


def stream_load_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load deliveries incrementally, and return the source delivery of each stored file.

    A newer delivery replaces a file's rows; an older or empty one never does.
    """
    table = FactTable(spark, resolve_output_folder(spark, output))
    delivery_stream = stream_table(spark, data_dir, "extract_files")
    deliveries.start_loading(delivery_stream, table).awaitTermination()
    return deliveries.summarize_loaded_files(table)


def stream_extract_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each request's status (saved, failed or retrying) as its pages arrive."""
    page_stream = stream_table(spark, data_dir, "result_pages")
    return _run_stream_and_read(
        requests.start_request_status, page_stream, output
    ).drop("attempts")


def stream_monthly_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the monthly series incrementally, with no cutoff for late-arriving facts."""
    fact_stream = stream_table(spark, data_dir, "production")
    monthly_df = _run_stream_and_read(
        summaries.start_monthly_series, fact_stream, output
    )
    return monthly_df.select(
        *MONTH_KEYS, "fact_rows", "active_entities", "qty", "amount"
    )


def stream_load_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track daily counts of loaded rows, loaded files and late-arriving rows.

    A row is late if it is loaded more than two months after its reference month.
    """
    fact_stream = stream_table(spark, data_dir, "production")
    daily_df = _run_stream_and_read(summaries.start_load_activity, fact_stream, output)
    return daily_df.select("load_day", "fact_rows", "files", "late_rows", "max_lag")


def stream_pair_measures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pair each entity's monthly quantity and amount as they arrive, keeping unmatched rows.

    ``paired_at`` is when the second of the two measures first arrived.
    """
    return _run_stream_and_read(
        lines.start_measure_pairs, stream_table(spark, data_dir, "wide_rows"), output
    )


def stream_dedup_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate repeated and redelivered staged lines, then store and return the unique lines.

    Lines are duplicates if they match on everything except the received timestamp.
    """
    deduplicated_df = _run_stream_and_read(
        lines.start_unique_lines, stream_table(spark, data_dir, "wide_rows"), output
    )
    return deduplicated_df.select(
        "source_file",
        "line_no",
        "period_label",
        "measure_name",
        "entity_label",
        array_size("cells").alias("cell_count"),
        "raw_total",
    )
