"""Window anchors from locally consistent parsing by recompression (Jeż, 2016).

Each round collapses every run of equal symbols into one symbol. It then partitions the alphabet
into left and right symbols and merges each adjacent left-right pair. A symbol is identified by a
hash of its components, and one bit of that hash determines its side. All tasks therefore agree on
both without sharing a dictionary, and identical passages are parsed identically except near their
boundaries.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from panelspark.llm.arrays import mix64, is_run_start

_SENTINEL_DISTANCE = 1 << 29


class Symbols(NamedTuple):
    """Symbol hashes (``names``) and word counts (``sizes``) in text order. A run counts once.

    A symbol is *interior* to a window that starts at or before word ``first`` and ends at or after
    word ``last``: parsing produces it regardless of the text outside the window.
    """

    names: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def pick(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(column.take(indices) for column in self))


def window_anchors(words: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor (largest interior symbol) of the window starting at each word.

    An anchor depends only on the words in its window, so identical windows have the same anchor.
    """
    symbols = Symbols(*map(np.concatenate, zip(*_iter_interior_symbols(words, width))))
    ranks = np.minimum(symbols.sizes, 255).astype(np.uint64) << 56 | symbols.names >> 8
    min_starts = np.maximum(symbols.last - (width - 1), 0)
    n_starts = symbols.first - min_starts + 1

    # Reverse sparse table: cover each symbol's window starts with two ranges of length 2^k, then
    # propagate the maxima down to ranges of length 1.
    anchors = np.zeros(len(words), np.uint64)
    for level in reversed(range(width.bit_length())):
        step = 1 << level
        anchors[step:] = np.maximum(anchors[step:], anchors[:-step])
        indices = np.flatnonzero(n_starts >> level == 1)
        np.maximum.at(anchors, min_starts.take(indices), ranks.take(indices))
        np.maximum.at(
            anchors, symbols.first.take(indices) - (step - 1), ranks.take(indices)
        )
    return anchors


def _iter_interior_symbols(words: np.ndarray, width: int) -> Iterator[Symbols]:
    """Yield the single-word symbols, then each round's new pairs that can be window-interior."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, np.ones(len(words), np.int32), positions, positions)
    yield symbols
    # Each round shrinks the sequence to about 3/4 of its length.
    for round_no in range(math.ceil(math.log(width, 4 / 3))):
        symbols, pairs = _compress_pairs(_compress_runs(symbols), round_no)
        yield pairs.pick(np.flatnonzero(pairs.last - pairs.first < width))


def _compress_runs(symbols: Symbols) -> Symbols:
    """Collapse each run of equal symbols into one symbol.

    The hash ignores the run length, so it is unchanged when a window truncates the run.
    """
    is_start = is_run_start(symbols.names)
    runs = symbols.pick(np.flatnonzero(is_start))
    return runs._replace(first=symbols.first[np.roll(is_start, -1)])


def _compress_pairs(symbols: Symbols, round_no: int) -> tuple[Symbols, Symbols]:
    """Merge adjacent left-right pairs, returning the compressed sequence and the new pairs.

    Whether a left symbol merges depends on its successor, and a right symbol on its predecessor.
    """
    hashes, sizes, first, last = symbols
    is_left = (hashes >> round_no & 1).astype(bool)
    first = np.where(is_left, first, np.insert(first, 0, -_SENTINEL_DISTANCE)[:-1])
    last = np.where(is_left, np.append(last, np.int32(_SENTINEL_DISTANCE))[1:], last)

    starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    hashes[starts] = mix64(
        hashes[starts] * np.uint64(0xD6E8FEB86659FD93) + hashes[starts + 1]
    )
    sizes[starts] += sizes[starts + 1]
    keep_mask = np.ones(len(hashes), bool)
    keep_mask[starts + 1] = False
    merged = Symbols(hashes, sizes, first, last)
    return merged.pick(np.flatnonzero(keep_mask)), merged.pick(starts)
