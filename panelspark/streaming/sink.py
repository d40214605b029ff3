"""Exactly-once sink that writes micro-batches to a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from panelspark.sources.store import Table

COMPACT_ABOVE = 64


def in_months_of(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Prune ``stored`` to the ``ref_year``/``ref_month`` partitions in a batch, including null."""
    month_key = coalesce(col("ref_year") * 100 + col("ref_month"), lit(-1))
    return stored.filter(month_key.isin(batch.agg(collect_set(month_key)).first()[0]))


def start_table_sink(
    stream: DataFrame,
    table: Table,
    transform_batch: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Transform each micro-batch and upsert it into the table, or append if the table has no key.

    The batch ID is committed atomically with its rows, so a batch replayed after a restart is
    detected. The checkpoint is stored in the table's folder to keep the two in sync. The table is
    compacted as batches are written, so a read never has to merge many of them.
    With an ``interval`` such as ``"5 minutes"`` the query keeps running; otherwise it processes
    the available data and stops.
    """
    write_rows = table.upsert if table.key else table.append

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.mark("stream_batch", -1):
            write_rows(transform_batch(batch), stream_batch=batch_id)
            table.compact(COMPACT_ABOVE)
        else:
            # A replayed batch must still be evaluated for the aggregation state to advance.
            batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )
