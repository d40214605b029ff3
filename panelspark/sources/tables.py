"""Schemas and readers for the input tables, stored as ``{data_dir}/{name}.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.sources.paths import escape_glob

SCHEMAS = {
    "areas": "area_code string, area_name string, state_name string",
    "municipalities": "entity_code string, entity_name string, area_code string",
    "population": "entity_code string, ref_year int, residents bigint, published_on date",
    "result_pages": (
        "page_id bigint, area_code string, period_start date, measure_name string,"
        " fetched_at timestamp_ntz, html string"
    ),
    "extract_files": "file_id bigint, file_name string, modified_at timestamp_ntz, csv_text string",
    "wide_rows": (
        "source_file string, line_no int, period_label string, measure_name string,"
        " entity_label string, cells array<struct<category: string, raw_value: string>>,"
        " raw_total string, received_at timestamp_ntz"
    ),
    "production": (
        "fact_id bigint, period_label string, ref_year int, ref_month int, entity_name string,"
        " entity_code string, category string, qty bigint, amount decimal(18,2),"
        " source_name string, loaded_at timestamp_ntz, source_file string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream.

    A backlog is processed in micro-batches of about ``bytes_per_batch``, which limits the work
    lost if the query is interrupted.
    """
    # The file source requires a directory or a glob; using a glob also supports a single file.
    pattern = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(pattern)
