"""Archive pages as WARC files, compressing each record separately with a shared dictionary.

Individual records are too short to compress well. A Zstandard dictionary, trained on a bounded
sample of the records, recovers most of the compression ratio while preserving random access. Pages
are deduplicated by payload: the one with the smallest id is stored as a ``response``, and the
others become ``revisit`` records that reference it.

Edge cases: null html is an empty payload, and a null or empty URL is written as ``about:blank``.
Whitespace and other characters that are invalid in a URI are percent-encoded. Null ids sort last.
Every row gets a record with a unique id; a duplicate row becomes a revisit of its first occurrence.
With too few training records, archives are written without a dictionary, and an empty table
produces no archives. Only ``page_id``, ``url`` and ``html`` are read.
"""

import base64
import hashlib
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    make_valid_utf8,
    md5,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelspark.llm import warc_format
from panelspark.llm.sizing import bounded_sample, estimate_num_partitions, row_bytes
from panelspark.llm.warc_format import Record
from panelspark.llm.words import text_or_empty
from panelspark.operators.scaling import broadcast_if_small
from panelspark.sources.paths import (
    drafted_file,
    resolve_folder_uri,
    escape_glob,
    open_file,
)
from panelspark.sources.workspace import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)
_MIN_TRAINING_RECORDS = 16
_BATCH_BYTES = 4 << 20
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime = _UNKNOWN_DATE,
    min_revisit_bytes: int = 0,
    level: int = 5,
    dictionary_bytes: int = 110 << 10,
    sample_bytes: int = 8 << 20,
    html_bytes_per_file: int = 64 << 20,
) -> DataFrame:
    """Write ``pages-NNNNNNNN.warc.zst`` files and return their offset index.

    Payloads under ``min_revisit_bytes`` are never deduplicated. The dictionary is trained on at
    most ``sample_bytes`` of pages. The folder must not already contain an index; the index is
    committed last, so it marks the folder as complete.
    """
    spark = pages.sparkSession
    uri = resolve_folder_uri(spark, folder)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = text_or_empty("html").cast("binary").alias("payload")
    url = make_valid_utf8("url").alias("url")
    pages = pages.select(col("page_id").cast("long"), url, payload)

    size_cols = F.length("payload").alias("size"), row_bytes("payload").alias("weight")
    digests = materialize(
        _with_digest_and_key(pages).select(
            "page_id", "url", "digest", "key", *size_cols
        )
    )
    total_bytes = digests.agg(F.sum("weight")).first()[0] or 0
    sample = bounded_sample(pages, "payload", sample_bytes, total_bytes)
    dictionary = _train_dictionary(sample, date, dictionary_bytes, level)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        name = f"pages-{TaskContext.get().partitionId():08d}.warc.zst"
        if (first_row := next(rows, None)) is not None:
            records = _iter_page_records(
                itertools.chain([first_row], rows), date, min_revisit_bytes
            )
            yield from _to_record_batches(
                _write_archive(records, uri, name, date, dictionary, level),
                _INDEX_SCHEMA,
            )

    num_files = estimate_num_partitions(pages, total_bytes, html_bytes_per_file)
    revisits = _find_revisits(digests.where(col("size") >= min_revisit_bytes))
    # A single shuffle partitions pages into files and sorts each revisit marker before its page.
    rows = (
        _with_digest_and_key(pages)
        .drop("digest")
        .unionByName(revisits, allowMissingColumns=True)
    )
    rows = rows.repartition(num_files, "key").sortWithinPartitions(
        "key", isnull("original")
    )
    rows.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file``, ``offset`` and ``length`` of each page's compressed record."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{escape_glob(folder)}/index"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the archives as one row per page, validating checksums, digests and record counts.

    A revisit has a null ``payload``, the size and digest of the original payload, and the
    original page's id in ``refers_to``.
    """
    uri = resolve_folder_uri(spark, folder)

    def read_pages(name: str, remaining_records: int) -> Iterator[dict]:
        with open_file(uri, name) as file:
            for record in warc_format.read_records(file):
                if record.fields["WARC-Type"] in ("response", "revisit"):
                    remaining_records -= 1
                    yield _record_to_page(record)
        if remaining_records:
            raise ValueError(f"{name} does not hold the records that the index lists")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_entry in (row for batch in batches for row in batch.to_pylist()):
            yield from _to_record_batches(
                read_pages(file_entry["file"], file_entry["count"]), _PAGE_SCHEMA
            )

    files = materialize(read_index(spark, folder).groupBy("file").count())
    return files.repartition(max(files.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(_PAGE_SCHEMA)
    )


def _with_digest_and_key(pages: DataFrame) -> DataFrame:
    """Add a SHA-256 payload ``digest`` (more collision-resistant than SHA-1) and a row ``key``."""
    pages = pages.withColumn("digest", unhex(sha2("payload", 256)))
    return pages.withColumn("key", md5(to_json(struct("page_id", "url", "digest"))))


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return the ``key`` and ``original`` page of each row that duplicates an earlier payload."""
    page = struct(col("page_id").isNull().alias("unnamed"), "page_id", "key", "url")
    originals = digests.groupBy("digest").agg(
        F.min(page).alias("original"), count("*").alias("n")
    )
    # Avoid skew: joining directly to the aggregate would send all copies of a payload to one task.
    duplicate_digests = broadcast_if_small(originals.where("n > 1").drop("n"))
    revisits = digests.join(duplicate_digests, "digest").where("key != original.key")
    return revisits.select("key", "original").distinct()


def _train_dictionary(
    sample: pa.Table, date: str, dictionary_bytes: int, level: int
) -> bytes:
    records = [
        _build_page_record({**page, "key": str(index)}, None, 0, date).serialize()
        for index, page in enumerate(sample.to_pylist())
    ]
    if len(records) < _MIN_TRAINING_RECORDS:
        return b""
    size = min(dictionary_bytes, sum(map(len, records)) // 10)
    return zstandard.train_dictionary(
        size, records, k=1024, d=8, level=level
    ).as_bytes()


def _iter_page_records(
    rows: Iterator[dict], date: str, min_revisit_bytes: int
) -> Iterator[Record]:
    for _, group in itertools.groupby(rows, itemgetter("key")):
        first_row = next(group)
        pages = group if first_row["original"] else itertools.chain([first_row], group)
        for repeat, page in enumerate(pages):
            duplicate_of = (
                page if repeat and len(page["payload"]) >= min_revisit_bytes else None
            )
            yield _build_page_record(
                page, first_row["original"] or duplicate_of, repeat, date
            )


def _build_page_record(
    page: dict, original: dict | None, repeat: int, date: str
) -> Record:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["key"], repeat, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(page['payload'])}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = (
        _HTTP_HEADER_TEMPLATE % len(page["payload"]) + warc_format.RECORD_TERMINATOR
    )
    if not original:
        return Record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["key"], 0, date),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return Record(fields | revisit_fields, http_header)


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=")


def _sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write_archive(
    records: Iterator[Record],
    uri: str,
    name: str,
    date: str,
    dictionary: bytes,
    level: int,
) -> Iterator[dict]:
    """Write one archive, yielding the index entry of each page."""
    compress = warc_format.create_compressor(dictionary, level).compress
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(uri, name, date),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    warcinfo = Record(
        warcinfo_fields, b"software: panelspark\r\nformat: WARC File Format 1.1\r\n"
    )
    with drafted_file(uri, name) as stream:
        offset = stream.write(
            warc_format.build_dictionary_frame(dictionary)
            + compress(warcinfo.serialize())
        )
        for record in records:
            length = stream.write(compress(record.serialize()))
            page_id = record.fields["Page-ID"]
            yield {"page_id": page_id, "file": name, "offset": offset, "length": length}
            offset += length


def _record_to_page(record: Record) -> dict:
    fields = record.fields
    http_header, _, payload = record.block.partition(warc_format.RECORD_TERMINATOR)
    content_length = int(re.search(rb"Content-Length: (\d+)", http_header)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), _sha1_base32(payload)) != (
        content_length,
        digest,
    ):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": content_length,
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += 512 + len(row.get("payload") or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
