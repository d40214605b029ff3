"""DataFrame size estimation for partitioning and size-bounded sampling."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

_ROW_OVERHEAD_BYTES = 64
_SAMPLE_KEY_RANGE = 1 << 53


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB, unless the session already configures a size.

    The default is 64 MB, and each task holds several copies of a batch outside the JVM heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 8 << 20)


def row_bytes(text: Column | str) -> Column:
    """Estimate a row's size in bytes as its text length plus a fixed per-row overhead."""
    return coalesce(octet_length(text), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES


def total_bytes(df: DataFrame, text: Column | str) -> int:
    """Estimate the total size of all rows in bytes."""
    return df.agg(F.sum(row_bytes(text))).first()[0] or 0


def estimate_num_partitions(df: DataFrame, n_bytes: int, partition_bytes: int) -> int:
    """Return the number of partitions needed to keep each within ``partition_bytes``.

    Smaller inputs get up to one partition per core, provided each holds at least 1 MB.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(n_bytes / partition_bytes), min(n_cores, n_bytes >> 20), 1)


def bounded_sample(
    df: DataFrame, text: str, max_bytes: int, size: int | None = None
) -> pa.Table:
    """Collect a deterministic sample of distinct, whole rows totalling at most ``max_bytes``.

    Rows are sampled uniformly, excluding any larger than a quarter of ``max_bytes``. ``size`` is
    the total size of ``df`` in bytes, if already known.
    """
    fraction = max_bytes / max(total_bytes(df, text) if size is None else size, 1)
    sampled_df = df.withColumn(
        "_ticket", pmod(xxhash64(*df.columns), lit(_SAMPLE_KEY_RANGE))
    )
    sampled_df = sampled_df.filter(
        (col("_ticket") < fraction * _SAMPLE_KEY_RANGE)
        & (row_bytes(text) <= max_bytes / 4)
    )
    cumulative_bytes = F.sum(row_bytes(text)).over(Window.orderBy("_ticket"))
    deduped_df = sampled_df.dropDuplicates(["_ticket"]).withColumn(
        "_so_far", cumulative_bytes
    )
    sample = deduped_df.filter(col("_so_far") <= max_bytes).toArrow()
    return sample.sort_by("_ticket").select(df.columns)
