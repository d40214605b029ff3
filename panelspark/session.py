"""SparkSession builder with defaults tuned for panelspark jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from panelspark.sources.workspace import is_local

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # There are many small extract files; the 4 MB default would pack only 32 into each task.
    "spark.sql.files.openCostInBytes": "262144",
    # Sketches and lists are aggregated by category and month, far above the default 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A dashboard's stages exceed the default 100 cache entries and would recompile on each refresh.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates the planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit.

    The library works with any session; these settings only improve performance.
    """
    conf = {**DEFAULT_SPARK_CONF, **(settings or {})}
    builder = SparkSession.builder.appName("panelspark").config(map=conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and not spark.sparkContext.getConf().contains(
        _SHUFFLE_PARTITIONS_KEY
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark
