"""Hashing and index arithmetic on NumPy arrays, for use inside Spark tasks.

Variable-length sequences are stored as segments of one flat array. Their *bounds* hold the start
offset of each segment, followed by the end offset of the last.
"""

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C13


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to bounds."""
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=bounds[1:])
    return bounds


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    nonempty_ids = np.flatnonzero(np.diff(bounds))
    sums[nonempty_ids] = np.add.reduceat(values, bounds[nonempty_ids], dtype=dtype)
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of each sliding eight-byte window as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Convert segments to an Arrow list array, reinterpreting uint64 as int64 for Spark."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(bounds.astype(np.int32), signed)


class RollingHash:
    """Karp-Rabin rolling hash, modulo 2^64, over a sequence of well-mixed symbols."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.full(len(symbols), _HASH_BASE, np.uint64))
        self._rewind = np.cumprod(
            np.full(len(symbols), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._prefixes = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers, out=self._prefixes[1:])

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every window of ``width`` symbols, indexed by start offset."""
        sums = self._prefixes[width:] - self._prefixes[:-width]
        return sums * self._rewind[: len(sums)]

    def spans(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the given windows, which must not be empty."""
        return (
            self._prefixes[starts + widths] - self._prefixes[starts]
        ) * self._rewind[starts]
