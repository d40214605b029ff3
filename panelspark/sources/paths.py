"""Path and file utilities for the session's configured file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    java_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        java_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        java_path,
    )


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a folder as Spark does, returning a fully qualified URI that tasks can open."""
    fs, path = hadoop_path(spark, folder)
    uri = fs.makeQualified(path).toUri()
    scheme = re.sub(r"^s3[an]$", "s3", uri.getScheme())
    return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


@contextmanager
def drafted_file(uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream for writing a file atomically from within a task.

    Data goes to a temporary file in the hidden ``_drafts`` folder, which is then renamed. A lost
    executor never leaves a partial file under the final name, and a retry overwrites the file from
    the previous attempt.
    """
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(f"{root}/_drafts")
    temp_path = f"{root}/_drafts/{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{root}/{name}")


def open_file(uri: str, name: str) -> pa.NativeFile:
    """Open a file in the folder for random-access reads from within a task."""
    fs, root = FileSystem.from_uri(uri)
    return fs.open_input_file(f"{root}/{name}")
