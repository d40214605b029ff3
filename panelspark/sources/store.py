"""Versioned Parquet outputs with atomic commits.

Spark's overwrite modes delete before writing, so an interrupted job leaves partial output. Here
each change is written to a new folder, and a small numbered JSON manifest then records which
folders are current. Nothing is modified in place or deleted, so readers get snapshot isolation and
never see uncommitted data from an interrupted job.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import partial
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from panelspark.operators.scaling import (
    BROADCAST_BYTES,
    estimated_size_bytes,
    materialize_with_size,
)
from panelspark.sources.paths import hadoop_path, escape_glob
from panelspark.sources.workspace import materialize_as_parquet, run_concurrently


class VersionLog:
    """A commit log of numbered JSON manifests under ``{root}/_versions``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._fs, self._folder = hadoop_path(spark, f"{root}/_versions")

    def _file(self, version: int) -> JavaObject:
        return self._folder.suffix(f"/{version:010d}.json")

    def latest(self) -> dict:
        """Return the latest manifest. Versions are contiguous, so no folder listing is needed."""
        version, step = 0, 1
        while step:
            if self._fs.exists(self._file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if not version:
            return {"version": 0}
        with closing(self._fs.open(self._file(version))) as stream:
            return json.loads(stream.readAllBytes())

    def add(self, previous_manifest: dict, **content) -> None:
        """Commit the version after ``previous_manifest``; raise if another job already wrote it."""
        manifest = {**content, "version": previous_manifest["version"] + 1}
        temp_path = self._folder.suffix(f"/_{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(manifest).encode())
        target_path = self._file(manifest["version"])
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise RuntimeError(
                f"another job wrote {target_path.toString()}; run this one again"
            )


def _next_folder_name(previous_manifest: dict) -> str:
    """Generate a unique folder name that sorts after those of earlier versions."""
    return f"{previous_manifest['version'] + 1:010d}-{uuid.uuid4().hex}"


class StagedBatch(NamedTuple):
    """A batch of ``rows`` that is written but not visible until :meth:`Table.commit`."""

    name: str
    rows: DataFrame
    previous: dict


class Table:
    """A Parquet table that supports appends and upserts by ``key`` in atomic batches.

    Upserts are merge-on-read: only the new rows and their keys are written, and reads filter out
    the superseded rows. :meth:`compact` merges all batches into one. A commit can include *marks*,
    such as the last stream batch applied, which are updated atomically with the rows. Only one
    writer at a time is supported.

    With ``max_key_bytes``, reads never shuffle rows. The replaced keys are broadcast, and a commit
    that would push them over that size limit rewrites the retained rows instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        schema: str | StructType | None = None,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        max_key_bytes: int | None = None,
    ) -> None:
        self.spark, self.path = spark, str(path)
        self._versions = VersionLog(spark, self.path)
        manifest = self._versions.latest()
        self._schema = schema
        self._max_key_bytes = max_key_bytes
        self.key = manifest.get("key", list(key))
        self._partition_by = manifest.get("partition_by", list(partition_by))

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.batch_count() > 0

    def batch_count(self) -> int:
        """Return the number of batches in the current version."""
        return len(self._versions.latest().get("batches", ()))

    def mark(self, name: str, default: int | None = None) -> int | None:
        """Return the last committed value of a mark, or ``default`` if it is unset."""
        return self._versions.latest().get("marks", {}).get(name, default)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not change the returned DataFrame."""
        return self._rows_of(self._versions.latest())

    def _rows_of(self, manifest: dict) -> DataFrame:
        if not manifest["version"]:
            if self._schema is None:
                raise FileNotFoundError(f"there is no table at {self.path}")
            return self.spark.createDataFrame([], self._schema).limit(0)
        schema = StructType.fromJson(manifest["schema"])
        batch_names = list(manifest["batches"])
        upsert_batches = [
            name for name, is_upsert in manifest["batches"].items() if is_upsert
        ]
        if not upsert_batches:
            return self._scan("rows", batch_names, schema).drop("batch")
        last_upsert_idx = batch_names.index(upsert_batches[-1])
        older_df, newer_df = (
            self._scan("rows", names, schema)
            for names in (batch_names[:last_upsert_idx], batch_names[last_upsert_idx:])
        )
        keys_df = self._scan(
            "keys", upsert_batches, StructType([schema[name] for name in self.key])
        )
        if manifest.get("key_bytes") is not None:
            keys_df = broadcast(keys_df)
        retained_df = self._by_key(
            older_df, keys_df, "left_anti", col("rows.batch") < col("keys.batch")
        )
        return retained_df.unionByName(newer_df).drop("batch")

    def _by_key(
        self, df: DataFrame, keys_df: DataFrame, how: str, *extra_conditions: Column
    ) -> DataFrame:
        key_conditions = [
            col(f"rows.{name}").eqNullSafe(col(f"keys.{name}")) for name in self.key
        ]
        return df.alias("rows").join(
            keys_df.alias("keys"), [*key_conditions, *extra_conditions], how
        )

    def stage(self, df: DataFrame) -> StagedBatch:
        """Write a batch without making it visible to readers."""
        previous_manifest = self._versions.latest()
        name = _next_folder_name(previous_manifest)
        df.write.partitionBy(*self._partition_by).parquet(self._folder("rows", name))
        return StagedBatch(
            name, self._scan("rows", [name], df.schema).drop("batch"), previous_manifest
        )

    def commit(
        self,
        batch: StagedBatch,
        replaced_keys: DataFrame | None = None,
        *,
        alone: bool = False,
        **marks: int,
    ) -> None:
        """Commit a batch, replacing rows that match ``replaced_keys``, or all rows if ``alone``."""
        existing_batches = {} if alone else batch.previous.get("batches", {})
        is_upsert = bool(existing_batches) and replaced_keys is not None
        key_bytes = (
            batch.previous.get("key_bytes") if any(existing_batches.values()) else 0
        )
        if is_upsert:
            keys_df, new_key_bytes = self._write_keys(replaced_keys, batch.name)
            if self._max_key_bytes is None:
                key_bytes = None
            elif (
                key_bytes is not None
                and key_bytes + new_key_bytes <= self._max_key_bytes
            ):
                key_bytes += new_key_bytes
            else:
                existing_batches = {
                    self._carry_over(batch.previous, keys_df, new_key_bytes): False
                }
                is_upsert, key_bytes = False, 0
        self._versions.add(
            batch.previous,
            batches={**existing_batches, batch.name: is_upsert},
            key_bytes=key_bytes,
            marks={**batch.previous.get("marks", {}), **marks},
            schema=batch.rows.schema.jsonValue(),
            key=self.key,
            partition_by=self._partition_by,
        )

    def _write_keys(
        self, replaced_keys: DataFrame, batch_name: str
    ) -> tuple[DataFrame, int]:
        """Write the distinct keys, and return them with their estimated size in bytes."""
        observation = Observation()
        keys_df = (
            replaced_keys.select(*self.key)
            .distinct()
            .observe(observation, estimated_size_bytes().alias("bytes"))
        )
        return (
            materialize_as_parquet(keys_df, self._folder("keys", batch_name)),
            observation.get.get("bytes") or 0,
        )

    def _carry_over(
        self, previous_manifest: dict, replaced_keys: DataFrame, replaced_bytes: int
    ) -> str:
        """Rewrite a version's rows not in ``replaced_keys`` as one batch, and return its name.

        Joins against the smaller key set: an anti join on the replaced keys or a semi join on the
        retained keys.
        """
        df = self._rows_of(previous_manifest)
        existing_keys = df.select(*self.key).distinct()
        retained_keys, retained_bytes = materialize_with_size(
            self._by_key(existing_keys, replaced_keys, "left_anti")
        )
        keys_df, how = (
            (retained_keys, "left_semi")
            if retained_bytes < replaced_bytes
            else (replaced_keys, "left_anti")
        )
        if min(retained_bytes, replaced_bytes) <= BROADCAST_BYTES:
            keys_df = broadcast(keys_df)
        else:
            keys_df = keys_df.hint("shuffle_hash")
        return self.stage(
            self._by_key(df, keys_df, how).hint("rebalance", *self._partition_by)
        ).name

    def overwrite(self, df: DataFrame, **marks: int) -> None:
        """Replace all rows."""
        self.commit(self.stage(df), alone=True, **marks)

    def append(self, df: DataFrame, **marks: int) -> None:
        """Append rows as a new batch."""
        self.commit(self.stage(df), **marks)

    def upsert(self, df: DataFrame, **marks: int) -> DataFrame:
        """Upsert rows using null-safe key matching, and return the written rows."""
        batch = self.stage(df)
        self.commit(batch, batch.rows, **marks)
        return batch.rows

    def compact(self, max_batches: int = 1) -> None:
        """Rewrite the table as one batch if its batch count exceeds ``max_batches``."""
        if self.batch_count() > max_batches:
            self.overwrite(self.read().hint("rebalance", *self._partition_by))

    def _folder(self, subfolder: str, batch_name: str) -> str:
        return f"{self.path}/{subfolder}/batch={batch_name}"

    def _scan(
        self, subfolder: str, batch_names: list[str], schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType(list(schema)).add("batch", "string"))
        folders = [escape_glob(self._folder(subfolder, name)) for name in batch_names]
        df = reader.option("basePath", f"{self.path}/{subfolder}").parquet(*folders)
        return df.select(*schema.names, "batch")


@contextmanager
def new_release(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new folder under ``root`` that becomes the latest release if the block succeeds."""
    version_log = VersionLog(spark, root)
    previous_manifest = version_log.latest()
    name = _next_folder_name(previous_manifest)
    yield f"{root}/{name}"
    version_log.add(previous_manifest, folder=name)


def get_latest_release_path(spark: SparkSession, root: str) -> str:
    """Return the folder of the latest committed release under ``root``."""
    manifest = VersionLog(spark, root).latest()
    if not manifest["version"]:
        raise FileNotFoundError(f"nothing has been released under {root}")
    return f"{root}/{manifest['folder']}"


def publish_tables(
    spark: SparkSession,
    root: str,
    table_builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write tables concurrently, publish them atomically, and return the stored tables."""

    def write_table(folder: str, name: str) -> DataFrame:
        return materialize_as_parquet(table_builders[name](), f"{folder}/{name}")

    with new_release(spark, root) as folder:
        written_dfs = run_concurrently(
            spark, [partial(write_table, folder, name) for name in table_builders]
        )
    return dict(zip(table_builders, written_dfs))


def read_released(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table from the latest release under ``root``."""
    return spark.read.parquet(
        escape_glob(f"{get_latest_release_path(spark, root)}/{name}")
    )
