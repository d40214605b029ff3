"""Read and write a folder of CSV extracts as rows of ``file_name`` and text."""

import itertools
import re
from collections.abc import Iterator, Sequence
from datetime import datetime
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    first,
    get,
    greatest,
    lead,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    timestamp_millis,
    url_decode,
    when,
    xxhash64,
)

from panelspark.functions.file_names import is_csv, escape_file_name
from panelspark.functions.text import non_blank, replace
from panelspark.sources.paths import (
    drafted_file,
    resolve_folder_uri,
    hadoop_path,
    escape_glob,
    open_file,
)
from panelspark.sources.workspace import materialize

MAX_WHOLE_FILE_BYTES = 16 << 20
_LINES_PER_CHUNK = 4096
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
# Captures the file name, length and modification time from a Hadoop FileStatus string.
_FILE_STATUS_PATTERN = (
    r"(?s)/([^/]*); isDirectory=false; length=(\d+);[^/]*? modification_time=(-?\d+);"
)
# File names that Spark's readers skip or that Hadoop cannot open.
_UNREADABLE_NAME_PATTERN = r"^[_.]|:|\._COPYING_\z"


def create_small_file_session(
    spark: SparkSession, open_cost: int = 32 << 10
) -> SparkSession:
    """Clone the session with a lower file open cost, so scans pack many small files per task.

    With Spark's default open cost of 4 MB, each task gets only a few extracts, and task startup
    far outweighs read time. If the caller has already set an open cost, their session is returned
    instead. The caller's session is never modified.
    """
    if spark.conf.get(_OPEN_COST_KEY, None) is not None:
        return spark
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(_OPEN_COST_KEY, open_cost)
    return cloned_session


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name``, ``size_bytes`` and ``modified_at`` of each file in a folder.

    A missing folder returns no rows. Unlike Spark's own listing, this includes empty files and
    names that start with ``_`` or ``.``. Like Spark's, it is built and held in the JVM.
    """
    name, size, millis = (
        regexp_extract("value", _FILE_STATUS_PATTERN, group) for group in (1, 2, 3)
    )
    return (
        _list_file_statuses(spark, folder)
        .filter(name != "")
        .select(
            name.alias("file_name"),
            size.try_cast("bigint").alias("size_bytes"),
            timestamp_millis(millis.try_cast("bigint")).alias("modified_at"),
        )
    )


def _list_file_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Hadoop ``FileStatus`` string of each folder entry in a ``value`` column."""
    fs, path = hadoop_path(spark, folder)
    # Use the raw file system, because LocalFileSystem hides files named like checksum files.
    fs = fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    apache = spark._jvm.org.apache
    commons = apache.commons.collections4
    statuses = fs.listStatus(path) if fs.exists(path) else None
    to_string = commons.TransformerUtils.stringValueTransformer()
    status_strings = commons.CollectionUtils.collect(
        commons.IteratorUtils.getIterator(statuses), to_string
    )
    java_dataset = spark._jsparkSession.createDataset(
        status_strings, apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark)


def read_folder(
    spark: SparkSession,
    folder: str,
    since: datetime | None = None,
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read ``*.csv`` files with :func:`read_files`, optionally only those modified after ``since``.

    ``since`` is interpreted in the session time zone.
    """
    predicate = is_csv(col("file_name"))
    if since:
        predicate &= col("modified_at") > lit(since.isoformat()).cast("timestamp")
    return read_files(spark, folder, predicate, whole_bytes)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``*.csv`` files as deliveries: one row per file, with ``file_id`` and ``modified_at``."""
    files = read_folder(spark, folder, whole_bytes=1 << 62)
    deliveries = files.join(list_folder(spark, folder).drop("size_bytes"), "file_name")
    return deliveries.withColumn("file_id", xxhash64("file_name"))


def read_files(
    spark: SparkSession,
    folder: str,
    predicate: Column,
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the on-disk ``file_name`` and the ``csv_text`` of the files matching ``predicate``.

    ``predicate`` filters on the columns of :func:`list_folder`. Each file is read as one row, since
    it has its own header. Files larger than ``whole_bytes`` are split into chunks that each start
    with the header; ``line_offset`` is the number of data lines before a chunk. Invalid UTF-8 bytes
    are replaced with U+FFFD. Files that Spark's readers cannot load are opened directly by the
    tasks and are never chunked.
    """
    listing_df = list_folder(spark, folder).filter(predicate)
    read_mode = (
        when(col("size_bytes") == 0, "empty")
        .when(col("file_name").rlike(_UNREADABLE_NAME_PATTERN), "direct")
        .when(col("size_bytes") > whole_bytes, "pieces")
        .otherwise("whole")
    )
    required_modes = listing_df.agg(collect_set(read_mode)).first()[0]

    def scan(mode: str, file_format: str) -> DataFrame:
        files = _scan(spark, folder, file_format, skip=mode not in required_modes)
        return files.filter(predicate & (read_mode == mode))

    csv_text = make_valid_utf8(col("content").cast("string")).alias("csv_text")
    files = scan("whole", "binaryFile").select("file_name", csv_text)
    if "empty" in required_modes:
        files = files.union(
            listing_df.filter(read_mode == "empty").select("file_name", lit(""))
        )
    if "direct" in required_modes:
        direct_read_df = _with_content(listing_df.filter(read_mode == "direct"), folder)
        files = files.union(direct_read_df.select("file_name", csv_text))
    if "pieces" in required_modes:
        files = files.unionByName(
            _group_lines_into_chunks(scan("pieces", "text")), allowMissingColumns=True
        )
    return files


def _scan(spark: SparkSession, folder: str, file_format: str, skip: bool) -> DataFrame:
    """Scan a folder, excluding subfolders. Filters on the file metadata columns prune files."""
    paths = [] if skip else [escape_glob(folder)]
    df = spark.read.load(paths, file_format, recursiveFileLookup=True, lineSep="\n")
    path = col("_metadata.file_path")
    depth = len(re.findall("[^/]+", resolve_folder_uri(spark, folder))) + 1
    return df.filter(regexp_count(path, lit("[^/]+")) == depth).withColumns(
        {
            "file_name": url_decode(
                replace(substring_index(path, "/", -1), "+", "%2B")
            ),
            "size_bytes": col("_metadata.file_size"),
            "modified_at": col("_metadata.file_modification_time"),
            "block": col("_metadata.file_block_start"),
        }
    )


def _with_content(listing_df: DataFrame, folder: str) -> DataFrame:
    uri = resolve_folder_uri(listing_df.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with open_file(uri, name) as file:
                yield pa.record_batch({"file_name": [name], "content": [file.read()]})

    return listing_df.select("file_name").mapInArrow(
        read_partition, "file_name string, content binary"
    )


def _group_lines_into_chunks(scanned_df: DataFrame) -> DataFrame:
    """Reassemble lines read by multiple tasks into ordered chunks that start with the header."""
    lines = scanned_df.select(
        "file_name",
        "block",
        monotonically_increasing_id().alias("at"),
        make_valid_utf8("value").alias("line"),
    )
    chunk_keys = ["file_name", "block", "run"]
    non_blank_line = when(non_blank(col("line")), struct("at", "line"))
    chunks = materialize(
        lines.withColumn("run", col("at") - col("at") % _LINES_PER_CHUNK)
        .groupBy(*chunk_keys)
        .agg(sort_array(collect_list(non_blank_line))["line"].alias("lines"))
        .withColumns({"size": F.size("lines"), "first": get("lines", 0)})
    )
    file_window = Window.partitionBy("file_name").orderBy("block", "run")
    chunk_metadata = chunks.select(
        *chunk_keys,
        (F.sum("size").over(file_window) - col("size")).alias("before"),
        first("first", ignorenulls=True).over(file_window).alias("header"),
        lead("run").over(file_window).isNull().alias("is_last"),
    )
    preceding_lines = col("before")
    cumulative_lines = col("before") + col("size")
    # Drop chunks without data lines, except the last chunk of a file that has no data lines.
    keep_chunk = when(cumulative_lines > 1, col("size") > 0).otherwise(col("is_last"))
    csv_text = concat_ws(
        "\n", when(preceding_lines > 0, col("header")), "lines", lit("")
    )
    offset = greatest(preceding_lines - 1, lit(0)).cast("int")
    filtered_chunks = chunks.join(chunk_metadata, chunk_keys).filter(keep_chunk)
    return filtered_chunks.select(
        "file_name", csv_text.alias("csv_text"), offset.alias("line_offset")
    )


def write_files(chunks: DataFrame, folder: str, order_by: Sequence[str] = ()) -> None:
    """Write one UTF-8 file per ``file_name`` from the ``csv_text`` of its rows.

    With ``order_by``, a file can span multiple rows, which are streamed to it in that order;
    otherwise it must have exactly one. Spark's writers generate their own file names, so tasks
    write the files directly, naming each with :func:`escape_file_name`. Each write is atomic: an
    interrupted job or lost executor never leaves a partial file under its final name, and completed
    files are preserved.
    """
    uri = resolve_folder_uri(chunks.sparkSession, folder)
    if order_by:
        chunks = chunks.repartition("file_name").sortWithinPartitions(
            "file_name", *order_by
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_name, file_rows in itertools.groupby(rows, itemgetter("file_name")):
            with drafted_file(uri, file_name) as stream:
                for row in file_rows:
                    stream.write(row["csv_text"].encode())
            yield pa.record_batch({"file_name": [file_name]})

    escaped_df = chunks.select(
        escape_file_name(col("file_name")).alias("file_name"), "csv_text"
    )
    escaped_df.mapInArrow(write_partition, "file_name string").write.format(
        "noop"
    ).mode("append").save()
