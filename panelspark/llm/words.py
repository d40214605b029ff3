"""Splitting batches of texts into words without making a Python object per word.

A null text counts as an empty one. Texts are never cut: a chunk holds whole texts, so memory is
bounded by the chunk size or by the longest single text.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

from panelspark.llm.arrays import (
    counts_to_bounds,
    sliding_uint64_view,
    mix64,
    bounds_to_segment_ids,
    concat_ranges,
)
from panelspark.llm.sizing import limit_arrow_batch_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20
_PADDING = b" " * 8
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_or_empty(column: Column | str) -> Column:
    """The text, with null as the empty string."""
    return coalesce(column, lit(""))


def tokenize_column(column: Column | str) -> Column:
    """The words of a text, by built-in functions: what stands between ASCII white space."""
    return regexp_extract_all(text_or_empty(column), lit(WORD_PATTERN), 0)


class WordSpans(NamedTuple):
    """The words of some texts, as spans of one array of UTF-8 bytes."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def offsets(self) -> np.ndarray:
        """Where each word starts in the bare texts end to end; ``data`` has blanks around each."""
        return (
            self.starts - 1 - bounds_to_segment_ids(self.bounds) * (len(_PADDING) + 1)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word, the same in every task."""
        eights = sliding_uint64_view(self.data)
        hashes = mix64(eights[self.starts] & _BYTE_MASKS[np.minimum(self.lengths, 8)])
        hashes += self.lengths.view(np.uint64)

        long = np.flatnonzero(self.lengths > 8)
        further = (self.lengths[long] - 1) // 8
        word = np.repeat(long, further)
        offset = 8 * concat_ranges(1, further)
        keep = _BYTE_MASKS[np.minimum(self.lengths[word] - offset, 8)]
        parts = mix64(
            mix64(eights[self.starts[word] + offset] & keep) + offset.view(np.uint64)
        )
        hashes[long] += np.add.reduceat(parts, counts_to_bounds(further)[:-1])
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every run of ``width`` words within a text, and the texts' bounds."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts_to_bounds(counts)


def to_utf8_buffer(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts, each between ``before`` and ``after``, and their bounds."""
    edges = [pa.scalar(edge, pa.large_binary()) for edge in (before, after, b"")]
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = pc.binary_join_element_wise(
        edges[0], filled, *edges[1:]
    ).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data or b"", np.uint8, bounds[-1]), bounds


def to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Spans of UTF-8 bytes as an Arrow column, without a copy of the bytes."""
    buffers = pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(bounds) - 1, *buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte is ASCII white space."""
    return (data == 0x20) | (data - 0x09 < 5)


def is_ascii_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Whether each byte is one of A-Z, a-z and 0-9."""
    return ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)


def split_words(texts: pa.Array) -> WordSpans:
    """What stands between ASCII white space, unchanged."""
    data, bounds = to_utf8_buffer(texts, b" ", _PADDING)
    return _mask_to_spans(data, bounds, ~is_space(data))


def split_terms(texts: pa.Array) -> WordSpans:
    """Runs of letters and digits in lower case, so that case and punctuation do not matter.

    Outside ASCII, only the signs of Latin-1 and the general and CJK punctuation part terms.
    """
    data, bounds = to_utf8_buffer(pc.utf8_lower(texts), b" ", _PADDING)
    inside = is_ascii_alphanumeric(data) | (data >= 0x80)
    latin = np.flatnonzero(data == 0xC2)
    wide = np.flatnonzero(data - 0xE2 < 2)
    wide = wide[data[wide + 1] == 0x80]
    inside[np.concatenate([latin, latin + 1, wide, wide + 1, wide + 2])] = False
    return _mask_to_spans(data, bounds, inside)


def _mask_to_spans(
    data: np.ndarray, bounds: np.ndarray, inside: np.ndarray
) -> WordSpans:
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts = edges[0::2] + 1
    return WordSpans(
        data, starts, edges[1::2] - edges[0::2], np.searchsorted(starts, bounds)
    )


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Runs of rows that hold about ``chunk_bytes`` of text each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 64
    number = counts_to_bounds(sizes)[:-1] // chunk_bytes
    starts = np.flatnonzero(np.diff(number, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function that applies ``compute`` to chunks of valid, non-null texts."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_chunk_slices(texts, chunk_bytes):
                yield compute(texts[rows])

    limit_arrow_batch_size(SparkSession.active())
    # The mark keeps the optimizer from copying the costly call into filters on its result.
    function = arrow_udf(apply, result_type).asNondeterministic()
    return lambda column: function(make_valid_utf8(text_or_empty(column)))
