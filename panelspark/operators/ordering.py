"""Row numbers and running sums over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from panelspark.operators.scaling import broadcast_if_small
from panelspark.sources.workspace import materialize


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    keys: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 within each group of ``keys``, or globally if there are no keys.

    Adds ``position`` and ``group_rows``, and for each column ``x`` in ``sums`` its running sum
    ``running_x`` and its total ``group_x``. Keys must not be null, and ``order_by`` must have no ties.

    Rows are range-partitioned. Each partition is numbered independently and offset by the subtotals
    of the preceding ones, so the group-wide sort sees only one row per partition. Range boundaries
    come from sampling, so the partitioned rows are materialized before being used twice.
    """
    ranges = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranges = materialize(ranges)
    values = {"rows": lit(1), **{name: col(name) for name in sums}}

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = ranges.groupBy(*keys, "_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = subtotals.select(
        *keys,
        "_range",
        *(
            F.sum(name).over(preceding_window).alias(f"running_{name}")
            for name in values
        ),
        *(F.sum(name).over(group_window).alias(f"group_{name}") for name in values),
    )
    # Hash partitioning on the range ID would put several ranges in one task and leave others idle.
    with_offsets = ranges.join(
        broadcast_if_small(offsets), [*keys, "_range"]
    ).repartitionById(max(ranges.rdd.getNumPartitions(), 1), "_range")

    range_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        f"running_{name}": coalesce(f"running_{name}", lit(0))
        + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return (
        with_offsets.withColumns(running_sums)
        .withColumnRenamed("running_rows", "position")
        .drop("_range")
    )
