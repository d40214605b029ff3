"""Pivot facts back into entity-by-category extracts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    format_string,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from panelspark.domain import (
    AMOUNT,
    NO_ACTIVITY_MARKER,
    LABEL_HEADER,
    MEASURE_HEADER,
    MEASURES,
    PERIOD_HEADER,
    QUANTITY,
    TOTAL,
)
from panelspark.functions.delimited import quote
from panelspark.functions.formatting import format_localized_number
from panelspark.functions.numbers import sum_or_zero
from panelspark.operators.facts import MONTH_KEYS, nullable_measure_sums
from panelspark.operators.scaling import broadcast_if_small
from panelspark.sources.workspace import materialize

HEADER, BODY, FOOTER = range(3)
TASK_ROWS = 400_000

_ENTITY_KEYS = [*MONTH_KEYS, "entity_code"]
_NAME_KEYS = [*_ENTITY_KEYS, "entity_name"]
_CATEGORY_KEYS = [*MONTH_KEYS, "category"]


def build_crosstab_lines(facts: DataFrame) -> DataFrame:
    """Build the CSV lines of one extract per month and measure.

    Sort by ``section`` and ``entity_code`` to get the line order. A month's columns are its
    categories, sorted by name, followed by a total. Every fact must have a code and a category.
    """
    is_nonzero = (col("qty") != 0) | (col("amount") != 0)
    margins = materialize(
        facts.groupingSets([_CATEGORY_KEYS, _NAME_KEYS], *_NAME_KEYS, "category").agg(
            (grouping("category") == 0).alias("is_column"),
            count_if(is_nonzero).alias("figures"),
            *nullable_measure_sums(),
        )
    )
    month_window = Window.partitionBy(*MONTH_KEYS)
    columns = broadcast_if_small(
        margins.filter("is_column")
        .select(*_CATEGORY_KEYS, "qty", "amount")
        .withColumn("col_no", row_number().over(month_window.orderBy("category")))
        .withColumn("width", F.max("col_no").over(month_window))
    )
    # Entity names are unioned in as separate rows. These also give inactive entities an output
    # line, so facts without a nonzero value can be filtered out.
    names = margins.filter(~col("is_column"))
    widths = columns.filter(col("col_no") == 1).select(*MONTH_KEYS, "width")
    rows = (
        facts.filter(is_nonzero)
        .join(columns.drop("qty", "amount"), _CATEGORY_KEYS)
        .select(*_ENTITY_KEYS, "width", "col_no", "qty", "amount")
        .unionByName(
            names.select(_NAME_KEYS).join(widths, MONTH_KEYS), allowMissingColumns=True
        )
    )
    body = _build_data_lines(_sum_by_cell(_repartition_by_entity(rows, names)))
    # A null entity code marks the column totals as the footer.
    null_entity_cols = dict.fromkeys(
        ["entity_code", "entity_name"], lit(None).cast("string")
    )
    footers = _build_data_lines(columns.withColumns(null_entity_cols))
    return body.unionByName(footers).unionByName(
        _build_header_lines(columns), allowMissingColumns=True
    )


def _sum_by_cell(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_NAME_KEYS, "width", "col_no").agg(*nullable_measure_sums())


def _repartition_by_entity(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Repartition by month and entity code so cell and line aggregations need no further shuffle.

    Targets about :data:`TASK_ROWS` rows per partition, estimated from the ``figures`` counts in
    ``names``. Most cells have one row per measure, so pre-aggregation would save nothing. It is
    applied only to skewed keys: entities with more than :data:`TASK_ROWS` rows in one month.
    """
    row_count = sum_or_zero(col("figures") + 1).alias("rows")
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, names.agg(row_count).first()["rows"] // TASK_ROWS + 1
    )
    skewed_keys = broadcast_if_small(
        names.groupBy(*_ENTITY_KEYS).agg(row_count).filter(col("rows") > TASK_ROWS)
    )
    if not skewed_keys.isEmpty():
        preaggregated = _sum_by_cell(rows.join(skewed_keys, _ENTITY_KEYS, "left_semi"))
        rows = rows.join(skewed_keys, _ENTITY_KEYS, "left_anti").unionByName(
            preaggregated
        )
    return rows.repartition(num_partitions, *_ENTITY_KEYS)


def _texts() -> Column:
    """Format ``qty`` and ``amount`` into a struct keyed by measure name; zeros become null."""
    qty, amount = col("qty"), col("amount")
    return struct(
        when(qty != 0, format_localized_number(qty)).alias(QUANTITY),
        when(amount != 0, format_localized_number(amount, 2)).alias(AMOUNT),
    )


def _build_data_lines(cells: DataFrame) -> DataFrame:
    """Build one CSV line per month, entity code and measure from the sums per ``col_no``.

    Rows with a null ``col_no`` supply the entity name.
    """
    entities = (
        cells.withColumn("entry", when(isnotnull("col_no"), struct("col_no", _texts())))
        .groupBy(*MONTH_KEYS, "width", "entity_code")
        .agg(
            coalesce(F.max("entity_name"), lit("")).alias("entity_name"),
            map_from_entries(collect_list("entry")).alias("filled"),
            *nullable_measure_sums(),
        )
    )
    dense_cells = transform(
        sequence(lit(1), "width"), lambda col_no: col("filled")[col_no]
    )
    period = format_string("%02d/%04d", "ref_month", "ref_year")
    label = quote(coalesce(concat("entity_code", lit(" "), "entity_name"), lit(TOTAL)))

    def build_line(measure: str) -> Column:
        values = array_join(col("texts")[measure], ";", NO_ACTIVITY_MARKER)
        text = concat_ws(";", period, lit(measure), label, values)
        return struct(lit(measure).alias("measure_name"), text.alias("csv_line"))

    return entities.withColumn("texts", array_append(dense_cells, _texts())).select(
        *MONTH_KEYS,
        when(isnull("entity_code"), FOOTER).otherwise(BODY).alias("section"),
        "entity_code",
        inline(array(*map(build_line, MEASURES))),
    )


def _build_header_lines(columns: DataFrame) -> DataFrame:
    categories = sort_array(collect_list("category"))
    quoted = transform(concat(lit([LABEL_HEADER]), categories, lit([TOTAL])), quote)
    line = concat_ws(";", lit(PERIOD_HEADER), lit(MEASURE_HEADER), quoted)
    headers = columns.groupBy(*MONTH_KEYS).agg(
        line.alias("csv_line"), lit(HEADER).alias("section")
    )
    return headers.withColumn("measure_name", explode(lit(list(MEASURES))))
