"""Streaming ingestion of extract files as they are delivered."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from panelspark.domain import LOADED
from panelspark.jobs.loading import store_files
from panelspark.operators.extracts import (
    DELIVERY_ORDER,
    get_latest_deliveries,
    split_large_files,
    with_layout,
)
from panelspark.operators.facts import MONTH_KEYS, nullable_measure_sums
from panelspark.operators.loading import STANDARD_RULES, LoadRules, classify_files
from panelspark.operators.scaling import broadcast_if_small
from panelspark.sources.facts import FactTable
from panelspark.sources.store import Table
from panelspark.sources.workspace import materialize
from panelspark.streaming import sink

_DELIVERY_SCHEMA = "file_id bigint, file_name string, modified_at timestamp_ntz"


def delivery_log_table(table: FactTable) -> Table:
    """Return the log of every delivery's status: ``loaded``, ``stale`` or a rejection reason."""
    return Table(
        table.spark,
        f"{table.path}/deliveries",
        schema=f"{_DELIVERY_SCHEMA}, status string",
    )


def loaded_deliveries_table(table: FactTable) -> Table:
    """Return the table of the currently loaded delivery per file name, partitioned by month."""
    return Table(
        table.spark,
        f"{table.path}/origins",
        schema=f"{_DELIVERY_SCHEMA}, ref_year int, ref_month int",
        key=["file_name"],
        partition_by=MONTH_KEYS,
    )


def start_loading(
    deliveries: DataFrame,
    table: FactTable,
    rules: LoadRules = STANDARD_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that loads the latest loadable delivery of each file into the fact table.

    A correction replaces the file's rows; an older or empty delivery never does. A batch reads
    neither the facts nor the log, only the loaded deliveries for its own months. It is logged
    after loading, so a crash between the two steps just overwrites the same files on replay.
    """
    loaded_table = loaded_deliveries_table(table)
    is_loadable = col("status") == LOADED
    version = struct(*DELIVERY_ORDER)

    def load_batch(batch: DataFrame) -> DataFrame:
        classified = classify_files(
            with_layout(batch) if rules.strict else batch, rules
        )
        loaded_deliveries = loaded_table.read()
        entries = materialize(classified.select(*loaded_deliveries.columns, "status"))
        stored_versions = sink.in_months_of(loaded_deliveries, entries).select(
            "file_name", version.alias("stored")
        )
        candidates = get_latest_deliveries(entries.filter(is_loadable)).join(
            stored_versions, "file_name", "left"
        )
        accepted = materialize(
            candidates.filter(isnull("stored") | (version >= col("stored")))
        )
        accepted_ids = broadcast_if_small(
            accepted.select("file_id", lit(True).alias("taken"))
        )

        store_files(
            split_large_files(batch.join(accepted_ids, "file_id", "left_semi")),
            table,
            rules,
        )
        loaded_table.upsert(accepted.drop("status", "stored"))
        for updated_table in (table, loaded_table):
            updated_table.compact(sink.COMPACT_ABOVE)
        status = when(is_loadable & isnull("taken"), "stale").otherwise(col("status"))
        log_entries = entries.join(accepted_ids, "file_id", "left").withColumn(
            "status", status
        )
        return log_entries.drop("taken", *MONTH_KEYS)

    return sink.start_table_sink(
        deliveries, delivery_log_table(table), load_batch, interval
    )


def summarize_loaded_files(table: FactTable) -> DataFrame:
    """Return the delivery ID, row count and measure sums for each source file in the table."""
    loaded_deliveries = (
        loaded_deliveries_table(table)
        .read()
        .withColumnRenamed("file_name", "source_file")
    )
    file_totals = (
        table.read()
        .groupBy("source_file")
        .agg(count("*").alias("fact_rows"), *nullable_measure_sums())
    )
    return loaded_deliveries.select("source_file", "file_id").join(
        file_totals, "source_file"
    )
