"""Streaming aggregations of fact rows, with exact distinct counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    isnotnull,
    isnull,
    lit,
    month,
    to_date,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from panelspark.functions.periods import month_number
from panelspark.operators.facts import (
    MONTH_KEYS,
    filter_detail_rows,
    fact_month_index,
    nullable_measure_sums,
)
from panelspark.sources.store import Table
from panelspark.streaming.sink import start_table_sink

LATE_AFTER_MONTHS = 2


def start_monthly_series(
    facts: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts monthly detail row counts, active entity counts and sums."""
    active_entity = when(col("qty") > 0, col("entity_code"))
    rows = filter_detail_rows(facts).withColumn("member", active_entity)
    aggregates = [count("*").alias("fact_rows"), *nullable_measure_sums()]
    return _start_summary(
        rows, MONTH_KEYS, aggregates, "active_entities", path, interval
    )


def start_load_activity(
    facts: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts row counts, file counts and lag (in months) per load date."""
    lag_months = (
        month_number(year("loaded_at"), month("loaded_at")) - fact_month_index()
    )
    rows = facts.filter(isnotnull("loaded_at")).withColumns(
        {"load_day": to_date("loaded_at"), "member": col("source_file")}
    )
    aggregates = [
        count("*").alias("fact_rows"),
        count_if(lag_months > LATE_AFTER_MONTHS).alias("late_rows"),
        F.max(lag_months).alias("max_lag"),
    ]
    return _start_summary(rows, ["load_day"], aggregates, "files", path, interval)


def _start_summary(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    count_column: str,
    path: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert each group's ``aggregates``, with its distinct ``member`` count in ``count_column``.

    Structured Streaming does not support exact distinct counts, so the state has one entry per
    group and one per group member. Both are partially aggregated before the shuffle. Each batch
    emits the entries it updated, and every member seen for the first time increments the stored
    count. The work per batch therefore does not grow with the history.
    """
    table = Table(rows.sparkSession, path, key=keys)
    aggregate_names = rows.groupBy().agg(*aggregates).columns
    is_group_total = isnull("member")
    # In a stream, current_timestamp() is the batch timestamp, which is unchanged on replay.
    batch_time = col("batch_time")
    state_entries = (
        rows.withColumn("batch_time", current_timestamp())
        .withColumn("copy", explode(lit([False, True])))
        .filter(col("copy") | isnotnull("member"))
        .groupBy(*keys, when(~col("copy"), col("member")).alias("member"))
        .agg(*aggregates, (F.min(batch_time) == F.max(batch_time)).alias("is_new"))
    )

    def merge_batch(updated_entries: DataFrame) -> DataFrame:
        groups = updated_entries.groupBy(*keys).agg(
            count_if(col("is_new") & ~is_group_total).alias(count_column),
            *(
                F.max(when(is_group_total, col(name))).alias(name)
                for name in aggregate_names
            ),
        )
        if not table.exists():
            return groups
        stored_counts = table.read().select(*keys, col(count_column).alias("counted"))
        total = col(count_column) + coalesce("counted", lit(0))
        return (
            groups.join(stored_counts, list(keys), "left")
            .withColumn(count_column, total)
            .drop("counted")
        )

    return start_table_sink(state_entries, table, merge_batch, interval)
