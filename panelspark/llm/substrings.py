"""Exact substring deduplication: remove passages that also occur in an earlier document.

Documents are hash-partitioned once into *blocks* of a few megabytes and processed in three passes:

1. Recompression assigns each word window an anchor, its largest interior symbol, and anchors are
   matched across blocks. A window whose anchor occurs in no other document cannot be a duplicate.
2. Windows with shared anchors are fingerprinted, and the earliest document is found for each
   fingerprint.
3. Each block removes the windows that also occur in an earlier document.

A block emits one posting per distinct fingerprint, so even a passage in a third of all documents
costs one entry per block. Fingerprints (the ``names`` column) are packed into one row per block and
bucket for the shuffle. They are 64-bit hashes compared only within a block or bucket, so the
collision probability per window is about 10^-13 regardless of corpus size. Beyond about a terabyte,
one entry per block is too much for a single task, and packed rows hold few fingerprints anyway. The
same results are then computed with salted aggregations over one row per fingerprint.

Edge cases: null text is treated as empty. Every input row produces an output row. Rows with the
same id are not deduplicated against each other, nor is a text against itself; null ids sort last.
Texts shorter than one window are unchanged. Empty input produces an empty result. Only the id and
text columns are read.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod

from panelspark.llm.arrays import (
    RollingHash,
    counts_to_bounds,
    mix64,
    is_run_start,
    bounds_to_segment_ids,
    segment_sums,
)
from panelspark.llm.recompression import window_anchors
from panelspark.llm.sizing import estimate_num_partitions, total_bytes
from panelspark.llm.words import (
    to_string_array,
    split_words,
    text_or_empty,
    to_utf8_buffer,
)
from panelspark.operators.scaling import with_group_totals
from panelspark.sources.workspace import materialize_as_parquet

# Up to this many blocks, the most frequent fingerprint has fewer entries than a typical bucket.
PACKED_BLOCKS = 1 << 18
_ENTRY_SCHEMA = "bucket int, sender int, name binary, doc_id bigint"
_POSTING_SCHEMA = "bucket int, sender int, names binary, doc_ids binary"
_REPLY_SCHEMA = "receiver int, names binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint,"
    " spans array<struct<start: bigint, stop: bigint>>, text string"
)


def deduplicate_substrings(
    docs: DataFrame,
    width: int = 13,
    *,
    block_bytes: int = 4 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of ``width`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input. Returns ``doc_id``, ``n_words``, ``n_removed``,
    the removed ``spans`` (zero-based word indices, ``stop`` exclusive) and the ``text`` without
    those words and their trailing whitespace.
    """
    if width < 1:
        raise ValueError(f"a window needs at least one word, not {width}")
    n_blocks = estimate_num_partitions(
        docs, total_bytes(docs, text_column), block_bytes
    )
    blocks = docs.select(
        pmod(F.hash(id_column, text_column), lit(n_blocks)).alias("block"),
        col(id_column).cast("long").alias("doc_id"),
        make_valid_utf8(text_or_empty(text_column)).alias("text"),
    ).groupBy("block")

    def run_pass(replies: DataFrame, block_fn: Callable, schema: str) -> DataFrame:
        """Cogroup each block with its replies and apply ``block_fn``."""

        def process_block(block_docs: pa.Table, replies: pa.Table) -> pa.Table:
            return block_fn(
                _Block(block_docs, width, n_blocks), _unpack(replies["names"])[0]
            )

        return blocks.cogroup(replies.groupBy("receiver")).applyInArrow(
            process_block, schema
        )

    anchors = blocks.applyInArrow(
        lambda table: _Block(table, width, n_blocks).post_anchors(), _POSTING_SCHEMA
    )
    windows = run_pass(
        _find_shared_fingerprints(anchors, n_blocks),
        _Block.post_windows,
        _POSTING_SCHEMA,
    )
    return run_pass(
        _find_earlier_fingerprints(windows, n_blocks), _Block.cut, _RESULT_SCHEMA
    )


class _Block:
    """One block of documents, sorted by id, and their word windows."""

    def __init__(self, docs: pa.Table, width: int, n_buckets: int):
        self.docs = docs.sort_by("doc_id").combine_chunks().to_batches()[0]
        self.width, self.n_buckets = width, n_buckets
        self.words = split_words(self.docs["text"])
        self.symbols = self.words.hashes()
        self.starts, bounds = self.words.windows(width)
        doc_ids = self.docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.doc_ids = np.repeat(doc_ids, np.diff(bounds))

    def post_anchors(self) -> pa.Table:
        """First pass: emit a posting for each distinct anchor."""
        anchors = self._anchors()
        distinct = pc.unique(anchors[is_run_start(anchors)]).to_numpy()
        return self._posts(distinct, distinct, None)

    def post_windows(self, shared_anchors: np.ndarray) -> pa.Table:
        """Second pass: emit postings for windows whose anchor occurs in another block or document."""
        anchors = self._anchors()
        run_start_mask = is_run_start(anchors, self.doc_ids)
        run_anchors = anchors[run_start_mask]
        doc_ids = self.doc_ids[run_start_mask]
        local_duplicates = run_anchors[
            doc_ids > doc_ids[_first_occurrence_indices(run_anchors)]
        ]
        is_candidate = _is_in(
            run_anchors, np.concatenate([shared_anchors, local_duplicates])
        )[np.cumsum(run_start_mask) - 1]

        fingerprints = RollingHash(self.symbols).spans(
            self.starts[is_candidate], self.width
        )
        is_first = _first_occurrence_indices(fingerprints) == np.arange(
            len(fingerprints)
        )
        bucket_keys = fingerprints ^ anchors[is_candidate]
        return self._posts(
            fingerprints[is_first],
            bucket_keys[is_first],
            self.doc_ids[is_candidate][is_first],
        )

    def cut(self, earlier_fingerprints: np.ndarray) -> pa.Table:
        """Third pass: remove windows found in an earlier document, in this block or another."""
        fingerprints = RollingHash(self.symbols).spans(self.starts, self.width)
        is_duplicate = _is_in(fingerprints, earlier_fingerprints) | (
            self.doc_ids > self.doc_ids[_first_occurrence_indices(fingerprints)]
        )
        coverage_deltas = np.zeros(len(self.symbols) + 1, np.int32)
        coverage_deltas[self.starts[is_duplicate]] += 1
        coverage_deltas[self.starts[is_duplicate] + self.width] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0
        return pa.table(
            {
                "doc_id": self.docs["doc_id"],
                "n_words": self.words.counts,
                "n_removed": segment_sums(is_removed, self.words.bounds),
                **self._without(is_removed),
            }
        )

    def _anchors(self) -> np.ndarray:
        return window_anchors(self.symbols, self.width)[self.starts]

    def _posts(
        self, names: np.ndarray, bucket_keys: np.ndarray, doc_ids: np.ndarray | None
    ) -> pa.Table:
        buckets = (mix64(bucket_keys) % self.n_buckets).astype(np.int32)
        order = np.argsort(buckets)
        bucket_starts = np.flatnonzero(is_run_start(buckets[order]))
        bounds = np.append(bucket_starts, len(order))
        null_doc_ids = pa.nulls(len(bucket_starts), pa.binary())
        return pa.table(
            {
                "bucket": buckets[order[bucket_starts]],
                "sender": pa.repeat(self.docs["block"][0], len(bucket_starts)),
                "names": _pack(names[order], bounds),
                "doc_ids": (
                    null_doc_ids if doc_ids is None else _pack(doc_ids[order], bounds)
                ),
            }
        )

    def _without(self, is_removed: np.ndarray) -> dict[str, pa.Array]:
        """Return the removed word ``spans`` and the remaining ``text`` for each document."""
        words = self.words
        doc_indices = bounds_to_segment_ids(self.words.bounds)
        run_bounds = np.append(
            np.flatnonzero(is_run_start(is_removed, doc_indices)), len(is_removed)
        )
        is_removed_run = is_removed[run_bounds[:-1]]
        starts = run_bounds[:-1][is_removed_run]
        stops = run_bounds[1:][is_removed_run]
        span_docs = doc_indices[starts]
        spans = pa.StructArray.from_arrays(
            [starts - words.bounds[span_docs], stops - words.bounds[span_docs]],
            ["start", "stop"],
        )
        span_bounds = np.searchsorted(starts, words.bounds)

        data, bounds = to_utf8_buffer(self.docs["text"])
        offsets = np.append(words.offsets(), len(data))
        byte_starts = offsets[starts]
        byte_ends = np.minimum(offsets[stops], bounds[span_docs + 1])
        segment_lengths = np.diff(
            np.column_stack([byte_starts, byte_ends]).ravel(),
            prepend=0,
            append=len(data),
        )
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        return {
            "spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
            "text": to_string_array(
                retained_bytes,
                bounds - counts_to_bounds(byte_ends - byte_starts)[span_bounds],
            ),
        }


def _find_shared_fingerprints(posts: DataFrame, n_blocks: int) -> DataFrame:
    """Return each block's fingerprints that also occur in another block."""
    if n_blocks <= PACKED_BLOCKS:
        return posts.groupBy("bucket").applyInArrow(
            _match_shared_postings, _REPLY_SCHEMA
        )
    with_counts = with_group_totals(
        _explode_postings(posts), ["bucket", "name"], "sender", senders=lit(1)
    )
    return with_counts.filter("senders > 1").selectExpr(
        "sender AS receiver", "name AS names"
    )


def _find_earlier_fingerprints(posts: DataFrame, n_blocks: int) -> DataFrame:
    """Return each block's fingerprints that occur in an earlier document in another block."""
    if n_blocks <= PACKED_BLOCKS:
        return posts.groupBy("bucket").applyInArrow(
            _match_earlier_postings, _REPLY_SCHEMA
        )
    with_min_id = with_group_totals(
        _explode_postings(posts), ["bucket", "name"], "sender", F.min, first="doc_id"
    )
    return with_min_id.filter("doc_id > first").selectExpr(
        "sender AS receiver", "name AS names"
    )


def _explode_postings(posts: DataFrame) -> DataFrame:
    """Explode packed postings into one row per fingerprint, with its ``doc_id`` if present."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            (fingerprints, bounds), (doc_ids, _) = _unpack(table["names"]), _unpack(
                table["doc_ids"]
            )
            ids = (
                doc_ids.view(np.int64)
                if len(doc_ids)
                else pa.nulls(len(fingerprints), pa.int64())
            )
            rows = table.select(["bucket", "sender"]).take(
                bounds_to_segment_ids(bounds)
            )
            rows = rows.append_column(
                "name", _pack(fingerprints, np.arange(len(fingerprints) + 1))
            )
            yield from rows.append_column("doc_id", [ids]).to_batches()

    return materialize_as_parquet(posts.mapInArrow(explode_batches, _ENTRY_SCHEMA))


def _match_shared_postings(posts: pa.Table) -> pa.Table:
    fingerprints, bounds = _unpack(posts["names"])
    first_indices = _first_occurrence_indices(fingerprints)
    return _build_replies(
        posts, fingerprints, bounds, np.bincount(first_indices)[first_indices] > 1
    )


def _match_earlier_postings(posts: pa.Table) -> pa.Table:
    fingerprints, bounds = _unpack(posts["names"])
    doc_ids = _unpack(posts["doc_ids"])[0].view(np.int64)
    first_indices = _first_occurrence_indices(fingerprints)
    min_doc_ids = doc_ids.copy()
    np.minimum.at(min_doc_ids, first_indices, doc_ids)
    return _build_replies(
        posts, fingerprints, bounds, doc_ids > min_doc_ids[first_indices]
    )


def _build_replies(
    posts: pa.Table, names: np.ndarray, bounds: np.ndarray, is_match: np.ndarray
) -> pa.Table:
    counts = segment_sums(is_match, bounds)
    replies = {
        "receiver": posts["sender"],
        "names": _pack(names[is_match], counts_to_bounds(counts)),
    }
    return pa.table(replies).filter(counts > 0)


def _first_occurrence_indices(names: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each fingerprint."""
    codes = pc.dictionary_encode(names).indices.to_numpy()
    return np.flatnonzero(is_run_start(np.maximum.accumulate(codes)))[codes]


def _is_in(names: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(names, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return to_string_array(values.view(np.uint8), bounds * 8).view(pa.binary())


def _unpack(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = to_utf8_buffer(packed.combine_chunks())
    return data.view(np.uint64), bounds // 8
