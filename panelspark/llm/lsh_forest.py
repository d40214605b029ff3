"""Task-local NumPy routines for a MinHash LSH forest (Bawa, Condie and Ganesan, 2005)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelspark.llm.arrays import (
    RollingHash,
    counts_to_bounds,
    mix64,
    is_run_start,
    bounds_to_segment_ids,
    concat_ranges,
)
from panelspark.llm.words import split_words

SYMBOL_BYTES = 2
_MATRIX_CELLS = 1 << 22


class LSHForest(NamedTuple):
    """Similarity criteria and trie dimensions for near-duplicate search.

    Each of the ``trees`` indexes a text by a signature (label) of ``depth`` MinHash values of its
    shingles. A pair with similarity equal to ``threshold`` is found with probability at least
    ``target_recall``; recall is higher for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.99999
    trees: int = 32
    depth: int = 8

    def recall(self, prefix_length: int) -> float:
        """Return the probability that a pair at the threshold shares such a prefix in any tree."""
        return 1 - (1 - self.threshold**prefix_length) ** self.trees

    def prefix_lengths(self) -> range:
        """Return prefix lengths from ``depth`` down to the first that meets the target recall."""
        for prefix_length in range(self.depth, 0, -1):
            if self.recall(prefix_length) >= self.target_recall:
                return range(self.depth, prefix_length - 1, -1)
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall}"
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text bounds. A text shorter than a shingle gets one hash."""
        words = split_words(texts)
        counts = np.maximum(words.counts - self.shingle_words + 1, 1)
        widths = np.repeat(np.minimum(words.counts, self.shingle_words), counts)
        rolling_hash = RollingHash(np.append(words.hashes(), np.uint64(0)))
        return mix64(
            rolling_hash.spans(concat_ranges(words.bounds[:-1], counts), widths)
        ), counts_to_bounds(counts)

    def labels(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute one signature row per text, with a 16-bit MinHash value per tree and level."""
        hashes = (shingles >> 32).astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)) | 1
        )
        min_hashes = np.empty((len(multipliers), len(bounds) - 1), np.uint32)
        permuted = np.empty_like(hashes)
        for multiplier, row in zip(multipliers.astype(np.uint32), min_hashes):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), bounds[:-1], out=row
            )
        return mix64(min_hashes.T.astype(np.uint64)).astype(np.uint16, order="C")

    def candidates(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of candidate pairs between the ``left`` and ``right`` texts.

        Sorting makes signatures with a common prefix adjacent, so each trie is represented by its
        sorted signatures and their longest common prefix (LCP) array. The search for each text
        starts at its leaves and shortens the prefix in all trees at once, until every ``right``
        text is a candidate or the target recall is reached.
        """
        paths = signatures.reshape(-1, self.trees, self.depth).swapaxes(0, 1)
        order = np.lexsort(np.moveaxis(paths, 2, 0)[::-1])
        tree_ids = np.arange(self.trees)[:, None]
        paths = paths[tree_ids, order]
        lcp_lengths = np.logical_and.accumulate(
            paths[:, 1:] == paths[:, :-1], axis=2
        ).sum(axis=2)

        is_candidate = np.zeros((len(left), len(right)), bool)
        subtrie_ids = np.zeros(order.shape, np.int32)
        for prefix_length in self.prefix_lengths():
            active_rows = np.flatnonzero(~is_candidate.all(axis=1))
            if not len(active_rows):
                break
            subtrie_ids[tree_ids, order[:, 1:]] = np.cumsum(
                lcp_lengths < prefix_length, axis=1
            )
            left_subtries = subtrie_ids.take(left[active_rows], 1)
            right_subtries = subtrie_ids.take(right, 1)
            is_candidate[active_rows] = (
                left_subtries[:, :, None] == right_subtries[:, None, :]
            ).any(axis=0)
        return is_candidate


def jaccard(
    shingles: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
):
    """Compute the exact Jaccard similarity of shingle sets for every ``left``/``right`` text pair.

    Intersection sizes come from binary matrix products, computed in bounded chunks over only the
    shingles that occur in multiple texts. Results for a text paired with itself are not meaningful.
    """
    n_texts = len(bounds) - 1
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_ids = bounds_to_segment_ids(bounds)[order]
    is_distinct = is_run_start(shingles, text_ids)
    shingles = shingles[is_distinct]
    text_ids = text_ids[is_distinct]
    set_sizes = np.bincount(text_ids, minlength=n_texts)

    is_new_shingle = is_run_start(shingles)
    is_shared = ~(is_new_shingle & np.roll(is_new_shingle, -1))
    text_ids = text_ids[is_shared]
    columns = np.cumsum(is_new_shingle[is_shared]) - 1
    n_columns = int(columns[-1]) + 1 if len(columns) else 0
    chunk_width = max(_MATRIX_CELLS // n_texts, 1)
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, n_columns, chunk_width):
        chunk_slice = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((n_texts, min(chunk_width, n_columns - start)), np.float32)
        incidence[text_ids[chunk_slice], columns[chunk_slice] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (
        set_sizes[left, None] + set_sizes[right] - intersection_sizes
    )
