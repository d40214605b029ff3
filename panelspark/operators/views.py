"""Summary views of the fact table. They aggregate every stored row, including marginal totals.

Each view scans the facts unless the result of :func:`materialize_subtotals` is passed as ``sums``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    getbit,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    substring,
)

from panelspark.domain import SUM_TYPE
from panelspark.functions.formatting import format_localized_number
from panelspark.functions.numbers import rounded_ratio, sum_or_zero
from panelspark.operators.facts import MONTH_KEYS, nullable_measure_sums
from panelspark.sources.workspace import materialize

_PERIOD_KEYS = ["period_label", *MONTH_KEYS]
_MASK_BITS = 64


class Subtotals(NamedTuple):
    """Pre-aggregated facts from which every view can be built.

    Attributes:
        categories: the sums and means per period and category.
        names: the category bitmasks per period and entity name.
        places: the totals used to rank entities.
    """

    categories: DataFrame
    names: DataFrame
    places: DataFrame


def materialize_subtotals(facts: DataFrame) -> Subtotals:
    """Materialize the :class:`Subtotals` so that all views can reuse them."""
    # This table stays small however many entities there are; one partition lets row_number skip a shuffle.
    category_stats = materialize(_aggregate_by_category(facts)).coalesce(1)
    name_masks = materialize(
        _build_name_bitmasks(facts, _assign_category_bits(category_stats))
    )
    return Subtotals(
        category_stats, name_masks, materialize(_aggregate_by_entity(facts))
    )


def period_category_summary(
    facts: DataFrame, sums: Subtotals | None = None
) -> DataFrame:
    """Return distinct name counts, sums, and means of non-null cells per period and category."""
    group_cols = [*_PERIOD_KEYS, "category"]
    category_stats = sums.categories if sums else _aggregate_by_category(facts)
    combined = category_stats.unionByName(
        _count_names_per_category(facts, sums), allowMissingColumns=True
    )
    summary = combined.groupBy(*group_cols).agg(
        sum_or_zero("entities").alias("entities"),
        *(
            F.max(name).alias(name)
            for name in category_stats.columns
            if name not in group_cols
        ),
    )
    return summary.orderBy(*MONTH_KEYS, "category")


def _aggregate_by_category(facts: DataFrame) -> DataFrame:
    means = (
        rounded_ratio(F.sum(name), count(name), 2).cast(SUM_TYPE).alias(f"avg_{name}")
        for name in ("qty", "amount")
    )
    return facts.groupBy(*_PERIOD_KEYS, "category").agg(
        *nullable_measure_sums(), *means
    )


def _assign_category_bits(df: DataFrame) -> DataFrame:
    """Map each distinct category (column ``known``) to a bitmask ``word`` and ``bit`` position."""
    category_index = row_number().over(Window.orderBy("known")) - 1
    categories = df.select(col("category").alias("known")).distinct()
    position_cols = {
        "word": floor(category_index / _MASK_BITS),
        "bit": category_index % _MASK_BITS,
    }
    return broadcast(categories.withColumns(position_cols))


def _build_name_bitmasks(facts: DataFrame, category_bits: DataFrame) -> DataFrame:
    """Build a ``mask`` of the categories present for each period, entity name and ``word``."""
    return (
        facts.filter(isnotnull("entity_name"))
        .join(category_bits, col("category").eqNullSafe(col("known")))
        .groupBy(*_PERIOD_KEYS, "entity_name", "word")
        .agg(bit_or(expr("shiftleft(1L, bit)")).alias("mask"))
    )


def _count_names_per_category(facts: DataFrame, sums: Subtotals | None) -> DataFrame:
    """Return the exact distinct name count, ``entities``, for each period and category with names.

    A name has about one cell per period, category and measure, so a distinct count would shuffle
    nearly every cell. Encoding each name's categories as bitmasks keeps the shuffle small.
    """
    category_bits = _assign_category_bits(sums.categories if sums else facts)
    name_masks = sums.names if sums else _build_name_bitmasks(facts, category_bits)
    counts = (
        name_masks.withColumn("bit", explode(sequence(lit(0), lit(_MASK_BITS - 1))))
        .filter(getbit("mask", "bit") == 1)
        .groupBy(*_PERIOD_KEYS, "word", "bit")
        .agg(count("*").alias("entities"))
    )
    category = col("known").alias("category")
    return counts.join(category_bits, ["word", "bit"]).select(
        *_PERIOD_KEYS, category, "entities"
    )


def entity_ranking(facts: DataFrame, sums: Subtotals | None = None) -> DataFrame:
    """Rank entities by descending quantity; ties share the same ``qty_rank``.

    Only rows with a positive quantity are included. Amounts are loaded as separate rows, so
    ``amount`` stays null unless the measures were merged first.
    """
    totals = sums.places if sums else _aggregate_by_entity(facts)
    ranked = totals.join(_rank_quantities(totals), "qty").select(
        *totals.columns, "qty_rank"
    )
    return ranked.orderBy("qty_rank", "entity_name", "entity_code")


def _aggregate_by_entity(facts: DataFrame) -> DataFrame:
    return (
        facts.filter(col("qty") > 0)
        .groupBy("entity_name", "entity_code")
        .agg(count_distinct("period_label").alias("periods"), *nullable_measure_sums())
    )


def _rank_quantities(totals: DataFrame) -> DataFrame:
    """Rank each distinct positive ``qty`` without triggering a job, since views must stay lazy.

    Quantities are bucketed by their length and first three digits. Running counts are computed
    within each bucket, so only the buckets, fewer than 20,000, are sorted in a single partition.
    """
    digits = col("qty").cast("string")
    entity_count = col("places")
    bucket = length(digits) * 1000 + substring(digits, 1, 3).cast("int")
    qty_counts = (
        totals.groupBy("qty").agg(count("*").alias("places")).withColumn("band", bucket)
    )
    bucket_counts = qty_counts.groupBy("band").agg(F.sum(entity_count).alias("places"))
    bucket_offset = (
        F.sum(entity_count).over(Window.orderBy(desc("band"))) - entity_count
    )
    local_offset = (
        F.sum(entity_count).over(Window.partitionBy("band").orderBy(desc("qty")))
        - entity_count
    )
    joined = qty_counts.join(
        bucket_counts.select("band", bucket_offset.alias("above")), "band"
    )
    return joined.select("qty", (col("above") + local_offset + 1).alias("qty_rank"))


def monthly_series(facts: DataFrame, sums: Subtotals | None = None) -> DataFrame:
    """Return the sums and distinct name count per period, including inactive entities."""
    source = (
        sums.names.unionByName(sums.categories, allowMissingColumns=True)
        if sums
        else facts
    )
    series = source.groupBy("period_label", *MONTH_KEYS).agg(
        count_distinct("entity_name").alias("entities"), *nullable_measure_sums()
    )
    return series.orderBy(*MONTH_KEYS)


VIEWS = {
    "period_category_summary": period_category_summary,
    "entity_ranking": entity_ranking,
    "monthly_series": monthly_series,
}


def register_view(
    facts: DataFrame, name: str, sums: Subtotals | None = None
) -> DataFrame:
    """Register one of :data:`VIEWS` as a temporary view under its name, and return it."""
    view = VIEWS[name](facts, sums)
    view.createOrReplaceTempView(name)
    return view


def load_audit(facts: DataFrame) -> DataFrame:
    """Count rows overall, per period and per source file."""
    counts = facts.groupBy("period_label", "source_file").agg(
        count("*").alias("fact_rows")
    )
    return rollup_audit_counts(counts)


def rollup_audit_counts(counts: DataFrame) -> DataFrame:
    """Roll up ``fact_rows`` per period and source file to the three audit grains."""
    labels = {
        "all": lit(None),
        "period": col("period_label"),
        "file": col("source_file"),
    }
    grains = map_from_arrays(lit(list(labels)), array(*labels.values()))
    exploded = counts.select(explode(grains).alias("grain", "label"), "fact_rows")
    # Ensure the overall row exists even when the table is empty.
    overall = counts.sparkSession.sql(
        "SELECT 'all' AS grain, NULL AS label, 0 AS fact_rows"
    )
    grouped = exploded.unionByName(overall).groupBy("grain", "label")
    audit = grouped.agg(F.sum("fact_rows").alias("fact_rows"))
    return audit.withColumn("fact_rows_text", format_localized_number(col("fact_rows")))
