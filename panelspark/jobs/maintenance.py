"""Maintenance jobs for the fact table and its summary table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    every,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from panelspark.jobs.serving import refresh_views
from panelspark.operators.facts import (
    MONTH_KEYS,
    filter_detail_rows,
    nullable_measure_sums,
    with_defaults,
    with_repairs,
)
from panelspark.operators.scaling import broadcast_if_small, repartition_with_salt
from panelspark.sources.facts import FactTable
from panelspark.sources.store import Table

_SUMMARY_KEYS = [*MONTH_KEYS, "category"]


def copy_facts(facts_df: DataFrame, table: FactTable) -> None:
    """Overwrite the table with the given facts, without transforming them."""
    table.overwrite(repartition_with_salt(facts_df, MONTH_KEYS, "fact_id"))
    refresh_views(table)


def store_facts(facts_df: DataFrame, table: FactTable) -> None:
    """Fill in defaults for a missing source or load timestamp, then run :func:`copy_facts`."""
    copy_facts(with_defaults(facts_df), table)


def repair_table(table: FactTable) -> DataFrame:
    """Clean up verbatim loads: move margin rows to the rejects and split labels into code and name.

    Only the affected source files are rewritten, with their ids and values unchanged.
    Returns the change log, one row per changed fact.
    """
    action = col("action")
    annotated_df = with_repairs(table.read(positions=True))
    changes_df = annotated_df.filter(action.isNotNull())
    affected_files_df = broadcast_if_small(
        changes_df.select(col("source_file").alias("damaged")).distinct()
    )

    is_deleted = action.eqNullSafe("deleted")
    repaired_df = annotated_df.withColumns(
        {
            "entity_code": when(is_deleted, col("entity_code")).otherwise(
                col("new_code")
            ),
            "entity_name": when(is_deleted, col("entity_name")).otherwise(
                col("new_name")
            ),
            "reason": when(is_deleted, "margin"),
        }
    )
    replacement_df = repaired_df.unionByName(
        table.rejects(), allowMissingColumns=True
    ).join(
        affected_files_df, col("source_file").eqNullSafe(col("damaged")), "left_semi"
    )
    table.replace_files(
        repartition_with_salt(replacement_df, MONTH_KEYS, "fact_id"),
        affected_files_df.toDF("source_file"),
    )
    refresh_views(table)
    old_name = col("entity_name").alias("old_name")
    return changes_df.select("fact_id", action, old_name, "new_code", "new_name")


def loaded_since(cutoff: datetime, column: str = "loaded_at") -> Column:
    """Return whether the load timestamp is at or after ``cutoff``; false if it is null."""
    return isnotnull(column) & (
        col(column) >= lit(cutoff.isoformat()).cast("timestamp_ntz")
    )


def summary_table(spark: SparkSession, path: str) -> Table:
    """Return the table of row counts, distinct name counts and sums per month and category."""
    return Table(spark, path, key=_SUMMARY_KEYS)


def build_summary(facts_df: DataFrame, summary: Table) -> None:
    """Rebuild the summary from all detail rows."""
    summary.overwrite(_summarize(filter_detail_rows(facts_df)))


def refresh_summary(facts_df: DataFrame, summary: Table, since: datetime) -> DataFrame:
    """Incrementally refresh only the groups with inserted, deleted or renamed rows.

    Distinct counts are not additive, so changed groups are recomputed from their facts, and empty
    groups are deleted. Changes are detected by checksum, so the refresh is idempotent.
    Returns the full summary with each group's ``action``: ``inserted`` if all its rows were loaded
    at or after ``since``, ``updated`` if some were, and otherwise ``kept``.
    """
    details_df = filter_detail_rows(facts_df)
    checksums_df = details_df.groupBy(*_SUMMARY_KEYS).agg(
        _fact_checksum().alias("actual")
    )
    comparison_df = checksums_df.join(summary.read(), _SUMMARY_KEYS, "full")
    changed_keys_df = broadcast_if_small(
        comparison_df.filter("NOT (actual <=> check_sum)").select(*_SUMMARY_KEYS)
    )
    summary.commit(
        summary.stage(
            _summarize(details_df.join(changed_keys_df, _SUMMARY_KEYS, "left_semi"))
        ),
        changed_keys_df,
    )
    action = (
        when(loaded_since(since, "first_loaded_at"), "inserted")
        .when(loaded_since(since, "last_loaded_at"), "updated")
        .otherwise("kept")
    )
    refreshed_df = summary.read().withColumn("action", action)
    return refreshed_df.drop("check_sum", "first_loaded_at", "last_loaded_at")


def _fact_checksum() -> Column:
    """Return an aggregate checksum that detects loads (new ids) and repairs (changed names)."""
    return struct(count("*"), bit_xor(xxhash64("fact_id", "entity_name"))).cast(
        "string"
    )


def _summarize(details_df: DataFrame) -> DataFrame:
    return details_df.groupBy(*_SUMMARY_KEYS).agg(
        count("*").alias("fact_rows"),
        count_distinct("entity_name").alias("entities"),
        *nullable_measure_sums(),
        _fact_checksum().alias("check_sum"),
        when(every(isnotnull("loaded_at")), F.min("loaded_at")).alias(
            "first_loaded_at"
        ),
        F.max("loaded_at").alias("last_loaded_at"),
    )
