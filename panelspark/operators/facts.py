"""Filter, aggregate and repair rows of the fact table."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, localtimestamp, when

from panelspark.domain import DEFAULT_SOURCE, SUM_TYPE, TOTAL
from panelspark.functions.labels import has_code, is_total, label_code, label_name
from panelspark.functions.numbers import sum_or_zero, ticket
from panelspark.functions.periods import month_number

MONTH_KEYS = ["ref_year", "ref_month"]


def is_margin() -> Column:
    """Return whether a row is a stored ``Total`` cell, which would double-count other rows."""
    return (col("category") == TOTAL) | is_total(col("entity_name"))


def fact_month_index() -> Column:
    """Return a row's year and month as a sequential month index."""
    return month_number(col("ref_year"), col("ref_month"))


def filter_detail_rows(facts: DataFrame) -> DataFrame:
    """Keep additive rows: non-margin rows with a month from 1 to 12."""
    return facts.filter(col("ref_month").between(1, 12) & ~is_margin())


def filter_coded_rows(facts: DataFrame) -> DataFrame:
    """Keep detail rows with an entity code, since names do not uniquely identify entities."""
    return filter_detail_rows(facts).filter(col("entity_code").isNotNull())


def with_defaults(facts: DataFrame) -> DataFrame:
    """Fill missing ``source_name`` and ``loaded_at`` with the default source and current time."""
    defaults = {"source_name": lit(DEFAULT_SOURCE), "loaded_at": localtimestamp()}
    return facts.withColumns(
        {
            name: coalesce(name, default) if name in facts.columns else default
            for name, default in defaults.items()
        }
    )


def filter_months(
    facts: DataFrame,
    years: Collection[int] = (),
    first_month: int = 1,
    last_month: int = 12,
) -> DataFrame:
    """Keep rows within a range of calendar months for the given years (all years if empty)."""
    filtered = facts.filter(col("ref_month").between(first_month, last_month))
    return filtered.filter(col("ref_year").isin(*years)) if years else filtered


def sum_by(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``qty`` and ``amount`` per group, defaulting to 0. Spark prunes an unused aggregate."""
    return facts.groupBy(*keys).agg(
        sum_or_zero("qty").alias("qty"),
        sum_or_zero("amount").cast(SUM_TYPE).alias("amount"),
    )


def nullable_measure_sums() -> list[Column]:
    """Return sum expressions for ``qty`` and ``amount``, each null if all its inputs are null."""
    return [F.sum("qty").alias("qty"), F.sum("amount").cast(SUM_TYPE).alias("amount")]


def value_checksum() -> Column:
    """Return an aggregate that sums all values of both measures, used as a file checksum."""
    return sum_or_zero(coalesce(col("qty") + col("amount"), "qty", "amount")).cast(
        SUM_TYPE
    )


def require_distinct_years(base_year: int, compared_year: int) -> None:
    """Raise ``ValueError`` if the two years are equal."""
    if base_year == compared_year:
        raise ValueError(f"two different years are needed, but both are {base_year}")


def sum_comparison_years(
    facts: DataFrame, keys: list[str], base_year: int, compared_year: int
) -> DataFrame:
    """Sum ``base_qty`` and ``comp_qty`` for groups present in either year; a missing year is 0."""
    require_distinct_years(base_year, compared_year)
    year = col("ref_year")
    return (
        facts.filter(year.isin(base_year, compared_year))
        .groupBy(*keys)
        .agg(
            sum_or_zero("qty", year == base_year).alias("base_qty"),
            sum_or_zero("qty", year == compared_year).alias("comp_qty"),
        )
    )


def merge_measures(facts: DataFrame) -> DataFrame:
    """Merge separately loaded quantity and amount into one row per month, entity and category."""
    merged = facts.groupBy(*MONTH_KEYS, "entity_code", "entity_name", "category").agg(
        *nullable_measure_sums()
    )
    qty, amount = col("qty"), col("amount")
    pairing = (
        when(qty.isNotNull() & amount.isNotNull(), "both")
        .when(qty.isNotNull(), "qty_only")
        .when(amount.isNotNull(), "amount_only")
        .otherwise("idle")
    )
    return merged.withColumns({"pairing": pairing, "ticket": ticket(amount, qty)})


def with_repairs(facts: DataFrame) -> DataFrame:
    """Add the ``action``, ``new_code`` and ``new_name`` columns needed to repair a verbatim load.

    The action is ``deleted`` for margins, ``split`` for full labels stored as names, else null.
    """
    name = col("entity_name")
    code = col("entity_code")
    action = col("action")
    repair_action = when(is_margin(), "deleted").when(
        code.isNull() & has_code(name), "split"
    )
    return facts.withColumn("action", repair_action).withColumns(
        {
            "new_code": when(action.isNull(), code).when(
                action == "split", label_code(name)
            ),
            "new_name": when(action.isNull(), name).when(
                action == "split", label_name(name)
            ),
        }
    )
