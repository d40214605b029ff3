"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from panelspark.sources.paths import escape_glob


def get_shared_folder(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="panelspark-"))
    return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def resolve_output_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return ``folder`` if given, otherwise a unique path in the shared folder."""
    return (
        str(folder)
        if folder
        else f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(
    rows: DataFrame, folder: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet to a new folder and read it back.

    The output goes under the shared folder by default. Unlike :func:`materialize`, this allows
    column pruning in downstream reads.
    """
    spark = rows.sparkSession
    folder = resolve_output_folder(rows.sparkSession, folder)
    rows.write.partitionBy(*partition_by).parquet(folder)
    return (
        spark.read.schema(rows.schema)
        .parquet(escape_glob(folder))
        .select(*rows.columns)
    )


@contextmanager
def unsorted_writes(rows: DataFrame, open_files: int = 16) -> Iterator[DataFrame]:
    """Yield the DataFrame in a separate session with concurrent output writers enabled.

    By default a task sorts all its rows by partition before writing, spilling to disk. Here it
    sorts only the rows remaining once ``open_files`` partitions are open. The caller's settings
    take precedence and are not modified: changing this one would break writes in other threads.
    """
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    write_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", open_files)
    for key, value in spark.conf.getAll.items():
        if write_session.conf.isModifiable(key) or not key.startswith("spark."):
            write_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        yield write_session.table(
            f"{write_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, steps: Sequence[Callable]) -> list:
    """Run independent steps concurrently so that small Spark jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
