"""Training and inference for a bidirectional GRU with attention pooling over word windows.

Each word is represented by two vectors: a word embedding and a pooled character n-gram embedding,
so the model generalizes to unseen forms of known stems. The first dimension of every embedding is
a log-count ratio computed from the labels; the rest are learned with the network. This makes a few
dozen toxic examples sufficient.

A text's score is the maximum over its windows. Labels are per text, so each training step
backpropagates through the currently highest-scoring window of each text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelspark.llm import neural
from panelspark.llm.arrays import (
    counts_to_bounds,
    sliding_uint64_view,
    mix64,
    is_run_start,
    bounds_to_segment_ids,
    concat_ranges,
)
from panelspark.llm.neural import Weights
from panelspark.llm.words import iter_chunk_slices, split_terms

WINDOW, STRIDE = 96, 72
_GRAM_BYTES = (5, 7)
_ROW_BITS = 20
_VECTOR, _STATE = 2, 6
_WINDOWS_PER_BATCH = 512
_TOXIC_PER_STEP, _CLEAN_PER_STEP = 16, 48
_RATE, _EMBEDDING_RATE = 0.04, 0.5


class _EncodedTexts(NamedTuple):
    """Texts as vocabulary indices (``words``), plus the embedding rows of each vocabulary word."""

    words: np.ndarray
    bounds: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_bounds: np.ndarray

    def windows(self, text_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return overlapping windows covering the given texts, padded with -1, and per-text bounds."""
        starts = self.bounds[text_indices]
        ends = self.bounds[text_indices + 1]
        counts = np.maximum(-((starts + WINDOW - ends) // STRIDE), 0) + 1
        positions = (
            np.repeat(starts, counts)
            + STRIDE * concat_ranges(0, counts)
            + np.arange(WINDOW)[:, None]
        )
        word_ids = np.where(
            positions < np.repeat(ends, counts),
            self.words.take(positions, mode="clip"),
            -1,
        )
        return word_ids, counts_to_bounds(counts)

    def grams(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram embedding rows for the given words and the n-gram count per word."""
        counts = self.gram_bounds[word_ids + 1] - self.gram_bounds[word_ids]
        return self.gram_rows[concat_ranges(self.gram_bounds[word_ids], counts)], counts


def score(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Return each text's toxicity probability, or 0 if it has no letters or digits."""
    encoded = _encode_texts(texts)
    scores = np.zeros(len(texts))
    nonempty_indices = np.flatnonzero(np.diff(encoded.bounds))
    if len(nonempty_indices):
        windows, bounds = encoded.windows(nonempty_indices)
        vectors = _embed(
            weights["words"],
            weights["grams"],
            encoded,
            np.arange(len(encoded.word_rows)),
        )
        logits = _window_logits(weights, vectors, windows)
        scores[nonempty_indices] = neural.sigmoid(
            np.maximum.reduceat(logits, bounds[:-1]).astype(float)
        )
    return scores


def train(texts: pa.Array, is_toxic: np.ndarray, steps: int, seed: int) -> Weights:
    """Train the network. If either class has no examples, every text scores near 0."""
    rng = np.random.default_rng(seed)
    encoded, tables = _encode_and_count(texts, is_toxic)
    weights = neural.init_recurrent_weights(rng, 2 * _VECTOR, _STATE, gates=3)
    weights["attention"], weights["output"] = np.zeros((2, 1, 2 * _STATE), np.float32)
    weights["bias"] = np.full(1, -3, np.float32)
    optimizer = neural.Adam(weights)

    has_words = np.diff(encoded.bounds) > 0
    class_indices = [
        np.flatnonzero(has_words & (is_toxic == label)) for label in (False, True)
    ]
    for step in range(steps if all(map(len, class_indices)) else 0):
        samples = map(rng.choice, class_indices, (_CLEAN_PER_STEP, _TOXIC_PER_STEP))
        class_batches = [
            _top_scoring_windows(weights, encoded, indices, *class_tables)
            for indices, class_tables in zip(samples, tables)
        ]
        windows, inputs = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*class_batches)
        )
        labels = np.repeat(np.float32([0, 1]), [_CLEAN_PER_STEP, _TOXIC_PER_STEP])

        logits, backward = forward(weights, inputs, windows >= 0)
        d_inputs, gradients = backward((neural.sigmoid(logits) - labels) / len(labels))
        lr_decay = min(2 * (1 - step / steps), 1)
        optimizer.step(gradients, _RATE * lr_decay)
        _update_embeddings(
            tables, encoded, windows, d_inputs * (_EMBEDDING_RATE * lr_decay)
        )
    return weights | {"words": tables[-1, 0].copy(), "grams": tables[-1, 1].copy()}


def forward(
    weights: Weights, inputs: np.ndarray, valid_mask: np.ndarray
) -> neural.Pass:
    """Return each window's logit and a backward function for the input and weight gradients."""
    mask = valid_mask[:, None].astype(inputs.dtype)
    states, gru_backward = neural.bidirectional(neural.gru, weights, inputs, mask)
    attention = np.exp(weights["attention"] @ states) * mask
    attention /= attention.sum(axis=0)
    word_logits = weights["output"] @ states
    pooled = (attention * word_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[np.ndarray, Weights]:
        d_word_logits = attention * d_logits
        d_attention = d_word_logits * (word_logits - pooled)
        d_states = (
            weights["output"].T * d_word_logits + weights["attention"].T * d_attention
        )
        d_inputs, gradients = gru_backward(d_states)
        gradients["output"] = neural.outer_sum(d_word_logits, states)
        gradients["attention"] = neural.outer_sum(d_attention, states)
        return d_inputs, gradients | {"bias": d_logits.sum(keepdims=True)}

    return pooled[0] + weights["bias"], backward


def _encode_texts(texts: pa.Array) -> _EncodedTexts:
    terms = split_terms(texts)
    dict_encoded = pc.dictionary_encode(terms.hashes())
    word_ids = dict_encoded.indices.to_numpy()
    first_indices = np.flatnonzero(is_run_start(np.maximum.accumulate(word_ids)))

    # Pad each distinct word with spaces so that n-grams capture word boundaries.
    lengths = terms.lengths[first_indices] + 2
    word_bounds = counts_to_bounds(lengths)
    padded = np.append(
        terms.data[concat_ranges(terms.starts[first_indices] - 1, lengths)],
        np.zeros(8, np.uint8),
    )
    padded[word_bounds[:-1]] = padded[word_bounds[1:] - 1] = ord(" ")
    widths = np.minimum(lengths[:, None], _GRAM_BYTES)
    counts = (lengths[:, None] - widths + 1).ravel()
    starts = concat_ranges(np.repeat(word_bounds[:-1], len(_GRAM_BYTES)), counts)
    gram_hashes = mix64(
        sliding_uint64_view(padded)[starts]
        << np.repeat(64 - 8 * widths, counts).view(np.uint64)
    )

    hash_arrays = dict_encoded.dictionary.to_numpy(), gram_hashes
    rows = ((hashes >> 64 - _ROW_BITS).astype(np.int32) for hashes in hash_arrays)
    return _EncodedTexts(
        word_ids, terms.bounds, *rows, counts_to_bounds(counts)[:: len(_GRAM_BYTES)]
    )


def _embed(
    word_table: np.ndarray,
    gram_table: np.ndarray,
    encoded: _EncodedTexts,
    word_ids: np.ndarray,
) -> np.ndarray:
    """Concatenate each word's embedding with its max-pooled n-gram embeddings."""
    rows, counts = encoded.grams(word_ids)
    starts = counts_to_bounds(counts)[:-1]
    pooled = [
        np.maximum.reduceat(values, starts)
        for values in gram_table.take(rows, axis=0).T
    ]
    return np.vstack([word_table.take(encoded.word_rows[word_ids], axis=0).T, *pooled])


def _window_logits(
    weights: Weights, vectors: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    batches = np.split(
        windows, range(_WINDOWS_PER_BATCH, windows.shape[1], _WINDOWS_PER_BATCH), 1
    )
    logits = (
        forward(weights, vectors.take(batch, 1).swapaxes(0, 1), batch >= 0)[0]
        for batch in batches
    )
    return np.concatenate(list(logits))


def _top_scoring_windows(
    weights: Weights,
    encoded: _EncodedTexts,
    text_indices: np.ndarray,
    *tables: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ids and input vectors of each given text's highest-scoring window."""
    windows, bounds = encoded.windows(text_indices)
    dict_encoded = pc.dictionary_encode(np.maximum(windows, 0).ravel())
    vectors = _embed(*tables, encoded, dict_encoded.dictionary.to_numpy())
    local_ids = np.where(
        windows < 0, -1, dict_encoded.indices.to_numpy().reshape(windows.shape)
    )
    top_indices = np.lexsort(
        (_window_logits(weights, vectors, local_ids), bounds_to_segment_ids(bounds))
    )[bounds[1:] - 1]
    return windows[:, top_indices], vectors.take(local_ids[:, top_indices], 1).swapaxes(
        0, 1
    )


def _encode_and_count(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[_EncodedTexts, np.ndarray]:
    """Encode training texts in chunks and build embeddings from per-class document frequencies."""
    chunks = [_encode_texts(texts[:0])]
    doc_freqs = np.zeros((2, 2, 1 << _ROW_BITS), np.float32)
    for rows in iter_chunk_slices(texts):
        chunks.append(chunk := _encode_texts(texts[rows]))
        n_words = len(chunk.word_rows)
        text_word_pairs = pc.unique(
            bounds_to_segment_ids(chunk.bounds) * n_words + chunk.words
        ).to_numpy()
        text_indices, word_ids = np.divmod(text_word_pairs, max(n_words, 1))
        for label, (word_freqs, gram_freqs) in enumerate(doc_freqs):
            counts = np.bincount(
                word_ids[is_toxic[rows][text_indices] == label], minlength=n_words
            )
            counts = counts.astype(np.float32)
            np.add.at(word_freqs, chunk.word_rows, counts)
            np.add.at(
                gram_freqs,
                chunk.gram_rows,
                np.repeat(counts, np.diff(chunk.gram_bounds)),
            )
    return _concat_chunks(chunks), _count_based_embeddings(*doc_freqs)


def _concat_chunks(chunks: list[_EncodedTexts]) -> _EncodedTexts:
    """Concatenate encoded chunks. A word in multiple chunks keeps a separate id for each."""
    word_ids, bounds, word_rows, gram_rows, gram_bounds = zip(*chunks)
    id_offsets = counts_to_bounds([len(rows) for rows in word_rows]).tolist()
    return _EncodedTexts(
        np.concatenate([ids + offset for ids, offset in zip(word_ids, id_offsets)]),
        counts_to_bounds(
            np.concatenate([np.diff(chunk_bounds) for chunk_bounds in bounds])
        ),
        np.concatenate(word_rows),
        np.concatenate(gram_rows),
        counts_to_bounds(
            np.concatenate([np.diff(chunk_bounds) for chunk_bounds in gram_bounds])
        ),
    )


def _count_based_embeddings(
    clean_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Build three versions of the word and n-gram tables: for clean, toxic and unseen texts.

    Training texts use leave-one-out counts to match inference and avoid target leakage. Otherwise
    the network would overfit to words that occur in only one toxic text.
    """
    exposure = (toxic_counts[0].sum() + 1) / (clean_counts[0].sum() + 1)
    tables = np.zeros((3, *clean_counts.shape, _VECTOR), np.float32)
    tables[0, ..., 0] = _log_ratio_lower_bound(
        np.maximum(clean_counts - 1, 0), toxic_counts, exposure
    )
    tables[1, ..., 0] = _log_ratio_lower_bound(
        clean_counts, np.maximum(toxic_counts - 1, 0), exposure
    )
    tables[2, ..., 0] = _log_ratio_lower_bound(clean_counts, toxic_counts, exposure)
    return tables


def _log_ratio_lower_bound(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, exposure: float
) -> np.ndarray:
    """Return the toxic-to-clean log rate ratio minus two standard errors, floored at 0."""
    clean_counts = clean_counts + 0.5
    toxic_counts = toxic_counts + 0.5
    return np.maximum(
        np.log(toxic_counts / clean_counts / exposure)
        - 2 * np.sqrt(1 / toxic_counts + 1 / clean_counts),
        0,
    )


def _update_embeddings(
    tables: np.ndarray, encoded: _EncodedTexts, windows: np.ndarray, updates: np.ndarray
):
    """Apply a gradient descent step to the trainable dimensions of the rows used by ``windows``."""
    word_ids = windows[windows >= 0]
    updates = updates.swapaxes(1, 2)[windows >= 0]
    rows, counts = encoded.grams(word_ids)
    segment_ids = bounds_to_segment_ids(counts_to_bounds(counts))
    for dim in range(1, _VECTOR):
        values = tables[0, 1, rows, dim]
        is_max = (
            values
            == np.maximum.reduceat(values, counts_to_bounds(counts)[:-1])[segment_ids]
        )
        for word_table, gram_table in tables[..., dim]:
            np.subtract.at(word_table, encoded.word_rows[word_ids], updates[:, dim])
            np.subtract.at(
                gram_table, rows[is_max], updates[segment_ids[is_max], _VECTOR + dim]
            )
