"""Streaming jobs that deduplicate staged lines and pair quantities with amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    month,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from panelspark.domain import AMOUNT, QUANTITY, SUM_TYPE
from panelspark.functions.numbers import ticket
from panelspark.functions.periods import parse_period
from panelspark.operators.cleaning import get_clean_rows
from panelspark.operators.facts import MONTH_KEYS
from panelspark.operators.scaling import broadcast_if_small
from panelspark.sources.store import Table
from panelspark.streaming.sink import in_months_of, start_table_sink


def start_unique_lines(
    staged: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends deduplicated lines, no matter how late duplicates arrive.

    Lines are duplicates if they differ only in ``received_at``. Streaming ``dropDuplicates`` would
    shuffle all duplicates of a line to one task. Instead, each batch is partially aggregated before
    the shuffle, then anti-joined against the SHA-256 fingerprints of stored lines from the same
    source files. The table is partitioned by month, so a batch reads only its own months.
    """
    table = Table(staged.sparkSession, path, partition_by=MONTH_KEYS)
    period = parse_period(col("period_label"))
    month_columns = dict(zip(MONTH_KEYS, (year(period), month(period))))
    dedup_keys = [name for name in staged.columns if name != "received_at"]
    fingerprint = unhex(sha2(to_json(struct(*dedup_keys)), 256))

    def deduplicate_batch(batch: DataFrame) -> DataFrame:
        lines = batch.groupBy(*dedup_keys).agg(
            F.min("received_at").alias("received_at")
        )
        lines = lines.withColumns({"fingerprint": fingerprint, **month_columns})
        if table.exists():
            source_files = broadcast_if_small(batch.select("source_file").distinct())
            stored_lines = in_months_of(table.read(), batch.withColumns(month_columns))
            stored_fingerprints = stored_lines.join(
                source_files, "source_file", "left_semi"
            ).select("fingerprint")
            lines = lines.join(stored_fingerprints, "fingerprint", "left_anti").select(
                *lines.columns
            )
        return lines.hint("rebalance", *MONTH_KEYS)

    return start_table_sink(staged, table, deduplicate_batch, interval)


def start_measure_pairs(
    staged: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the quantity, amount and pairing status per entity and month.

    A single aggregation tracks both measures; a stream-stream join would keep every line in state.
    """
    key_columns = ["entity_code", "period_start"]

    def when_measure(measure: str, column: str) -> Column:
        return when(col("measure_name") == measure, col(column))

    first_arrivals = (
        F.min(when_measure(measure, "received_at")) for measure in (QUANTITY, AMOUNT)
    )
    sums = (
        get_clean_rows(staged)
        .filter(isnotnull("entity_code"))
        .groupBy(*key_columns)
        .agg(
            F.sum(when_measure(QUANTITY, "total")).cast(SUM_TYPE).alias("qty"),
            F.sum(when_measure(AMOUNT, "total")).cast(SUM_TYPE).alias("amount"),
            greatest(*first_arrivals).alias("later_arrival"),
        )
    )

    def with_pairing_status(pairs: DataFrame) -> DataFrame:
        qty, amount = col("qty"), col("amount")
        status = (
            when(qty.isNull(), "awaiting_qty")
            .when(amount.isNull(), "awaiting_amount")
            .otherwise("paired")
        )
        return pairs.select(
            *key_columns,
            qty,
            amount,
            status.alias("status"),
            when(status == "paired", col("later_arrival")).alias("paired_at"),
            ticket(amount, qty).alias("ticket"),
        )

    return start_table_sink(
        sums,
        Table(staged.sparkSession, path, key=key_columns),
        with_pairing_status,
        interval,
    )
