"""Store token ids as length-delimited records, with an offset index for shuffled reads.

A folder contains ``tokens-NNNNNNNN.records`` files and a Parquet table named ``index``. Reading the
files in name order yields documents by ascending id. Each document is one record (see ``framing``).
The payload is a 1-byte has-id flag, the 8-byte document id, a 1-byte token id width (2 or 4), and
the token ids, all little-endian.

Edge cases: null or empty text produces a record containing only the end token id. Every row
produces a record, including duplicates; null ids sort first, and ties on id are broken by a hash of
the text. Long texts are not split across records. Empty input produces an empty index and no record
files. Only the id and text columns are read.
"""

import io
import itertools
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from panelspark.llm import framing
from panelspark.llm.arrays import counts_to_bounds
from panelspark.llm.sizing import (
    limit_arrow_batch_size,
    estimate_num_partitions,
    total_bytes,
)
from panelspark.llm.tokenizing import Encoder
from panelspark.llm.words import iter_chunk_slices, text_or_empty
from panelspark.operators.ordering import with_row_numbers
from panelspark.sources.paths import (
    drafted_file,
    resolve_folder_uri,
    escape_glob,
    open_file,
)

_HEADER_FORMAT = "<?qB"
_INDEX_SCHEMA = (
    "doc_id bigint, file string, offset bigint, length bigint, n_tokens bigint"
)
_SEQUENCE_SCHEMA = "doc_id bigint, n_tokens bigint, ids binary"
_CHUNK_BYTES = 3 << 20
_READS_PER_BATCH = 256


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    special_as_text: bool = False,
    text_bytes_per_file: int = 64 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the records and return their index.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. The folder must not already
    contain an index; the index is committed last, so it serves as the completion marker.

    As in ``tokenizers``, a special token appearing literally in a text is encoded as that token's
    id. Set ``special_as_text`` to prevent documents from injecting control tokens into the stream.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    uri = resolve_folder_uri(spark, folder)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        encoder = Encoder(tokenizer_broadcast.value, special_as_text)
        file_name = f"tokens-{TaskContext.get().partitionId():08d}.records"
        bytes_written = 0
        with drafted_file(uri, file_name) as stream:
            for chunk in itertools.chain([first_chunk], chunks):
                payloads, n_tokens = _serialize(chunk, encoder, end_id)
                frames = framing.encode_frames(payloads)
                stream.write(b"".join(frames))
                bounds = bytes_written + counts_to_bounds(
                    [len(frame) for frame in frames]
                )
                bytes_written = bounds[-1]
                locations = {"file": [file_name] * len(chunk), "offset": bounds[:-1]}
                sizes = {"length": np.diff(bounds), "n_tokens": n_tokens}
                yield pa.record_batch({"doc_id": chunk["doc_id"], **locations, **sizes})

    text = make_valid_utf8(text_or_empty(text_column))
    texts_df = docs.select(
        col(id_column).cast("long").alias("doc_id"), text.alias("text")
    )
    n_files = estimate_num_partitions(
        docs, total_bytes(docs, text_column), text_bytes_per_file
    )
    sort_keys = "doc_id", xxhash64("text")
    sorted_df = texts_df.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``doc_id``, ``file``, byte ``offset`` and ``length``, and ``n_tokens``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{escape_glob(folder)}/index")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record files sequentially, validating every record.

    Returns ``doc_id``, ``n_tokens``, ``ids`` as little-endian uint32 values, and ``start``, the
    total number of tokens in all preceding records.
    """
    uri = resolve_folder_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            token_offset = file["running_n_tokens"] - file["n_tokens"]
            with open_file(uri, file["file"]) as raw, io.BufferedReader(
                raw, 1 << 20
            ) as stream:
                for payloads in framing.iter_payload_batches(stream, raw.size()):
                    sequences = _deserialize(payloads)
                    bounds = token_offset + counts_to_bounds(
                        sequences["n_tokens"].to_numpy()
                    )
                    token_offset = bounds[-1]
                    yield sequences.append_column("start", pa.array(bounds[:-1]))
            if token_offset != file["running_n_tokens"]:
                raise framing.CorruptRecordError(
                    f"{file['file']} does not hold what the index lists"
                )

    token_counts = (
        read_index(spark, folder)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    files = with_row_numbers(token_counts, ["file"], sums=["n_tokens"])
    partitioned_files = files.repartitionById(
        max(token_counts.count(), 1), col("position").cast("int")
    )
    return partitioned_files.mapInArrow(
        read_partition, f"{_SEQUENCE_SCHEMA}, start bigint"
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read ``doc_id``, ``n_tokens`` and ``ids`` in seeded random order, shuffling only the index."""
    sort_keys = xxhash64(lit(seed), "file", "offset"), "file", "offset"
    return read_indexed(read_index(spark, folder).orderBy(*sort_keys), folder)


def read_indexed(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records referenced by the given index rows, preserving row order."""
    uri = resolve_folder_uri(index.sparkSession, folder)

    def fetch_records(entries: list[dict]) -> pa.RecordBatch:
        for file_name in {entry["file"] for entry in entries}:
            with open_file(uri, file_name) as file:
                for entry in (entry for entry in entries if entry["file"] == file_name):
                    entry["frame"] = file.read_at(entry["length"], entry["offset"])
        return _deserialize(
            framing.decode_frames([entry["frame"] for entry in entries])
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _READS_PER_BATCH):
                yield fetch_records(batch.slice(start, _READS_PER_BATCH).to_pylist())

    return index.select("file", "offset", "length").mapInArrow(
        read_partition, _SEQUENCE_SCHEMA
    )


def _serialize(
    docs: pa.RecordBatch, encoder: Encoder, end_id: int
) -> tuple[list, np.ndarray]:
    width = 2 if max(encoder.n_ids - 1, end_id) < 1 << 16 else 4
    ids, bounds = encoder.encode(docs["text"])
    ids, end_bytes = ids.astype(f"<u{width}"), end_id.to_bytes(width, "little")
    doc_ids = docs["doc_id"].to_pylist()
    headers = (
        struct.pack(_HEADER_FORMAT, doc_id is not None, doc_id or 0, width)
        for doc_id in doc_ids
    )
    payloads = [
        b"".join((header, ids[start:stop], end_bytes))
        for header, start, stop in zip(headers, bounds, bounds[1:])
    ]
    return payloads, np.diff(bounds) + 1


def _deserialize(payloads: Sequence[bytes]) -> pa.RecordBatch:
    doc_ids, sequences = [], []
    for payload in payloads:
        has_id, doc_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
        doc_ids.append(doc_id if has_id else None)
        sequences.append(
            np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT))
        )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "n_tokens": [len(ids) for ids in sequences],
            "ids": [ids.astype("<u4").tobytes() for ids in sequences],
        }
    )
