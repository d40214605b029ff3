"""Partitioning, broadcast and materialization helpers for large or skewed data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from panelspark.sources.workspace import materialize_as_parquet, materialize

BROADCAST_BYTES = 32 << 20
NUM_SALT_BUCKETS = 1024
TASK_BYTES = 64 << 20


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    The optimizer inlines a projected expression into every filter and lambda that uses it. It does
    not inline generator output, so the columns are wrapped in a single-row generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the plan's leaf nodes, as Spark's output estimate multiplies at each join."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def _small_input_parallelism(rows: DataFrame) -> int:
    """Return the number of cores if the input is under ``TASK_BYTES`` per core, otherwise 0."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores if _estimate_input_bytes(rows) < cores * TASK_BYTES else 0


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the input is too small for its scan to use every core."""
    return _small_input_parallelism(rows) > 0


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores; a large input is not shuffled."""
    cores = _small_input_parallelism(rows)
    return rows.repartition(cores) if cores else rows


def materialize_wide_rows(rows: DataFrame) -> DataFrame:
    """Materialize wide rows, using Parquet for large inputs so that readers can prune columns."""
    return materialize(rows) if is_small_input(rows) else materialize_as_parquet(rows)


def repartition_with_salt(
    rows: DataFrame, keys: Sequence[str], member: str
) -> DataFrame:
    """Cluster rows by ``keys`` into evenly sized partitions, splitting hot keys across several.

    The ``member`` column distinguishes rows that share a key.
    """
    if cores := _small_input_parallelism(rows):
        return rows.repartitionByRange(cores, F.hash(*keys), member)
    return rows.hint("rebalance", *keys)


def estimated_size_bytes() -> Column:
    """Return an aggregate expression that estimates the total size of the rows in bytes."""
    return F.sum(octet_length(to_json(struct("*"))))


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and return them with their :func:`estimated_size_bytes`."""
    observation = Observation()
    rows = materialize(rows.observe(observation, estimated_size_bytes().alias("bytes")))
    return rows, observation.get.get("bytes") or 0


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize one side of a join, and broadcast it if it is at most ``limit`` bytes.

    Adaptive query execution (AQE) would only switch to a broadcast after shuffling the other side.
    Above the limit, both sides are shuffled in a plan whose skewed partitions AQE can split.
    """
    rows, size_bytes = materialize_with_size(rows)
    return broadcast(rows) if size_bytes <= limit else rows


def join_and_repartition(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join wide rows to a narrow ``lookup`` and repartition as :func:`repartition_if_small` does.

    The rows are shuffled at most once. A small lookup is broadcast and joined first, so unmatched
    rows are never shuffled. Otherwise the join's own shuffle distributes the rows.
    """
    lookup, size_bytes = materialize_with_size(lookup)
    if size_bytes > BROADCAST_BYTES:
        return rows.join(lookup, key)
    joined = rows.join(broadcast(lookup), key)
    cores = _small_input_parallelism(rows)
    return joined.repartition(cores) if cores else joined


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered from 1.

    A skewed group is never shuffled to one task in full. Spark applies limits of up to 1,000 in
    each task before the shuffle. For larger limits, the top rows of each salt bucket are selected
    first and then ranked together.
    """
    if count < 1:
        raise ValueError(f"a ranking needs at least one row, not {count}")

    def select_top_rows(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn(rank_column, rank).filter(
            col(rank_column) <= count
        )

    if count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = select_top_rows(
            rows, *keys, pmod(xxhash64(to_json(struct("*"))), lit(NUM_SALT_BUCKETS))
        )
    return select_top_rows(rows, *keys)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    member: str,
    agg_func: Callable[[Column | str], Column] = F.sum,
    **values: Column | str,
) -> DataFrame:
    """Add the group's sum, minimum or maximum of ``values`` to each row. Keys must not be null.

    A window over the raw rows would pull a whole group into one task. Instead, groups are salted
    by the hash of the ``member`` column, and the window runs over the partial aggregates only.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(member), lit(NUM_SALT_BUCKETS)))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(agg_func(value).alias(name) for name, value in values.items())
    )
    group_window = Window.partitionBy(*keys)
    totals = partial_aggs.withColumns(
        {name: agg_func(name).over(group_window) for name in values}
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")
