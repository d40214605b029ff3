"""Build the analysis panel from valid facts, quarantine the rest and reconcile the totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from panelspark.operators.facts import (
    MONTH_KEYS,
    filter_detail_rows,
    is_margin,
    nullable_measure_sums,
)
from panelspark.operators.identity import resolve_missing_codes
from panelspark.operators.quality import find_duplicate_facts
from panelspark.operators.scaling import broadcast_if_small
from panelspark.sources.store import new_release
from panelspark.sources.workspace import materialize_as_parquet

KEPT = "kept"
_CELL_KEYS = [*MONTH_KEYS, "entity_code", "category"]


def build_panel(
    facts_df: DataFrame, municipalities_df: DataFrame, root: str
) -> DataFrame:
    """Publish the ``panel``, ``quarantine`` and ``balance`` tables, and return the panel.

    The panel sums both measures per month, code and category, adds the municipality name and area,
    and is partitioned by month. The balance has row counts and sums for the valid facts and for
    each quarantine reason. If these do not reconcile with the input, nothing is published.
    """
    validated_df = with_quarantine_reason(facts_df, municipalities_df)
    valid_df = validated_df.filter(isnull("reason"))
    cells_df = valid_df.withColumn(
        "entity_code", coalesce("entity_code", "recovered_code")
    )
    recovered_count = count("recovered_code").alias("recovered_rows")
    cells_df = cells_df.groupBy(*_CELL_KEYS).agg(
        *_balance_aggregates(lit(1)), recovered_count
    )
    lookup_df = broadcast_if_small(
        municipalities_df.select("entity_code", "entity_name", "area_code")
    )
    enriched_df = cells_df.join(lookup_df, "entity_code", "left").select(
        *_CELL_KEYS, "entity_name", "area_code", *cells_df.drop(*_CELL_KEYS).columns
    )

    with new_release(facts_df.sparkSession, root) as folder:
        panel_df = materialize_as_parquet(
            enriched_df.hint("rebalance", *MONTH_KEYS), f"{folder}/panel", MONTH_KEYS
        )
        quarantine_df = validated_df.filter(isnotnull("reason")).select(
            *facts_df.columns, "reason"
        )
        quarantine_df = materialize_as_parquet(
            quarantine_df, f"{folder}/quarantine"
        ).withColumn("fact_rows", lit(1))
        combined_df = quarantine_df.unionByName(
            panel_df.withColumn("reason", lit(KEPT)), allowMissingColumns=True
        )
        balance_df = combined_df.groupBy("reason").agg(
            *_balance_aggregates("fact_rows")
        )
        actual = (
            materialize_as_parquet(balance_df, f"{folder}/balance")
            .agg(*_balance_aggregates("fact_rows"))
            .first()
        )
        if actual != (expected := facts_df.agg(*_balance_aggregates(lit(1))).first()):
            raise RuntimeError(
                f"panel and quarantine hold {actual}, but the facts {expected}"
            )
    return panel_df


def with_quarantine_reason(
    facts_df: DataFrame, municipalities_df: DataFrame
) -> DataFrame:
    """Add ``recovered_code`` for facts missing a code, and a quarantine ``reason`` (null if valid).

    The reason is the first match among ``margin``, ``bad_month``, ``surplus`` and ``no_code``.
    """
    resolved_df = resolve_missing_codes(filter_detail_rows(facts_df), municipalities_df)
    code_lookup_df = (
        resolved_df.select("entity_name", "entity_code")
        .dropna()
        .toDF("name", "recovered_code")
    )
    duplicates_df = find_duplicate_facts(facts_df).withColumn("surplus", lit(True))
    is_code_missing = isnull("entity_code")
    reason = (
        when(is_margin(), "margin")
        .when(~col("ref_month").between(1, 12), "bad_month")
        .when(col("surplus"), "surplus")
        .when(is_code_missing & isnull("recovered_code"), "no_code")
    )
    return (
        facts_df.join(broadcast_if_small(duplicates_df), "fact_id", "left")
        .join(
            broadcast_if_small(code_lookup_df),
            is_code_missing & (col("entity_name") == col("name")),
            "left",
        )
        .select(*facts_df.columns, "recovered_code", reason.alias("reason"))
    )


def _balance_aggregates(row_count: Column | str) -> list[Column]:
    return [*nullable_measure_sums(), F.sum(row_count).alias("fact_rows")]
