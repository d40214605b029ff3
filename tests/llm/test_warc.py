"""Test that WARC archives round-trip exactly and validate their bytes independently of the reader."""

import base64
import hashlib
import random
import re
import struct

import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from panelspark.llm import warc, warc_format
from panelspark.sources.workspace import materialize
from tests.compare import assert_rows, physical_plan
from tests.llm.corpus import make_df_with_conflicting_columns, random_prose

PAGES_SCHEMA = "page_id bigint, url string, html string"
COLUMNS = [
    "page_id",
    "record_type",
    "refers_to",
    "payload_bytes",
    "payload_digest",
    "payload",
]


def expected_records(rows: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    first_id_by_payload, records = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        payload_metadata = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        if payload in first_id_by_payload and len(payload) >= min_revisit_bytes:
            records.append(
                (
                    page_id,
                    "revisit",
                    first_id_by_payload[payload],
                    *payload_metadata,
                    None,
                )
            )
        else:
            first_id_by_payload.setdefault(payload, page_id)
            records.append((page_id, "response", None, *payload_metadata, payload))
    return records


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory, lost_writers):
    """Write several archives of pages with shared boilerplate; a third of the pages are identical."""
    rng = random.Random(12)
    archive_dir = tmp_path_factory.mktemp("with space") / "archives"
    boilerplate = random_prose(rng, 150)
    bodies = [random_prose(rng, 40) for _ in range(200)] + [
        "gone\r\n\r\nWARC/1.1\r\n"
    ] * 100
    rng.shuffle(bodies)
    rows = [
        (page_id, f"http://example.org/{page_id}", f"<nav>{boilerplate}</nav>{body}")
        for page_id, body in enumerate(bodies)
    ]
    index_df = warc.write_archives(
        make_df_with_conflicting_columns(spark, rows, PAGES_SCHEMA),
        archive_dir,
        html_bytes_per_file=150_000,
    )
    return archive_dir, rows, index_df.collect()


def test_round_trip(spark, archived):
    archive_dir, rows, _ = archived
    assert len(list(archive_dir.glob("*.warc.zst"))) > 1
    assert_rows(
        warc.read_archives(spark, archive_dir).select(COLUMNS), expected_records(rows)
    )


def test_each_record_decompresses_independently_with_leading_dictionary(archived):
    archive_dir, _, index = archived
    records = {}
    for entry in index:
        data = (archive_dir / entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        frame = data[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        records[entry.page_id] = zstandard.ZstdDecompressor(dictionary).decompress(
            frame
        )

    for record in records.values():
        header, _, body = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(body) - 4))
    warc_bytes = b"".join(records.values())
    assert len(set(re.findall(rb"WARC-Record-ID: (\S+)", warc_bytes))) == len(records)
    (referenced_id,) = set(re.findall(rb"WARC-Refers-To: (\S+)", warc_bytes))
    assert b"WARC-Type: response\r\nWARC-Record-ID: " + referenced_id in warc_bytes
    size_without_dictionary = sum(
        len(zstandard.compress(record, 5)) for record in records.values()
    )
    assert sum(entry.length for entry in index) < 0.5 * size_without_dictionary


def test_reads_record_by_offset(archived):
    archive_dir, _, index = archived
    with open(archive_dir / index[-1].file, "rb") as file:
        record = next(warc_format.read_records(file, index[-1].offset))
    assert record.fields["WARC-Target-URI"] == f"http://example.org/{index[-1].page_id}"


def test_respects_min_revisit_bytes_and_prevents_header_injection(spark, tmp_path):
    # The second URL simulates a header injection attack.
    rows = [
        (1, None, "ab"),
        (2, "http://é/a b\r\nPage-ID: 9", "ab"),
        (3, "", "abc"),
        (4, "u:", "abc"),
    ]
    warc.write_archives(
        make_df_with_conflicting_columns(spark, rows, PAGES_SCHEMA),
        tmp_path,
        min_revisit_bytes=3,
    )
    records_df = warc.read_archives(spark, tmp_path)
    assert_rows(records_df.select(COLUMNS), expected_records(rows, 3))
    expected_urls = [
        "about:blank",
        "http://%C3%A9/a%20b%0D%0APage-ID:%209",
        "about:blank",
        "u:",
    ]
    assert_rows(records_df.select("page_id", "url"), enumerate(expected_urls, 1))


def test_detects_truncated_archive(spark, tmp_path):
    warc.write_archives(
        make_df_with_conflicting_columns(
            spark, [(1, "u:", "one"), (2, "u:", "two")], PAGES_SCHEMA
        ),
        tmp_path,
    )
    (archive_path,) = tmp_path.glob("*.warc.zst")
    archive_path.write_bytes(archive_path.read_bytes()[:-20])
    with pytest.raises(Exception, match="does not hold the records|cut short"):
        warc.read_archives(spark, tmp_path).collect()


def test_heavily_duplicated_payload_uses_skew_join(spark, configure, monkeypatch):
    monkeypatch.setattr(warc, "broadcast_if_small", materialize)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    page_id = col("id").alias("page_id")
    digest = when(page_id % 4 == 0, page_id).otherwise(0).alias("digest")
    identifier_columns = (F.hex("id").alias(name) for name in ("url", "key"))
    revisits_df = warc._find_revisits(
        spark.range(20_000, numPartitions=8).select(
            page_id, digest, *identifier_columns
        )
    )
    assert len(revisits_df.collect()) == 15_000 and "skew=true" in physical_plan(
        revisits_df
    )


def test_handles_edge_case_rows(spark, tmp_path, odd_rows):
    rows = [(page_id, url, html) for page_id, html, url in odd_rows]
    warc.write_archives(
        make_df_with_conflicting_columns(spark, rows, PAGES_SCHEMA), tmp_path
    )
    assert_rows(
        warc.read_archives(spark, tmp_path).select(COLUMNS), expected_records(rows)
    )


def test_round_trip_with_all_empty_pages(spark, tmp_path):
    rows = [(page_id, None, None) for page_id in range(40)]
    warc.write_archives(
        make_df_with_conflicting_columns(spark, rows, PAGES_SCHEMA), tmp_path
    )
    assert_rows(
        warc.read_archives(spark, tmp_path).select(COLUMNS), expected_records(rows)
    )
