"""A bidirectional LSTM that classifies each block of a page as article content or boilerplate.

The design follows Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence
Labeling Model" (2020). A block's features are the names on its tag path, a hashed bag of words and
a few structural statistics. The two directions add context from preceding and following blocks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from panelspark.llm import neural
from panelspark.llm.arrays import counts_to_bounds, bounds_to_segment_ids, concat_ranges
from panelspark.llm.html_blocks import Block
from panelspark.llm.neural import Weights
from panelspark.llm.words import split_words

_WORD_BITS = 5
_VECTOR, _STATE = 24, 16


def featurize_blocks(
    pages: Sequence[Sequence[Block]], name_groups: Sequence[frozenset[str]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature row per block, starting with one flag per name group, and page bounds."""
    blocks = [block for page in pages for block in page]
    bounds = counts_to_bounds([len(page) for page in pages])

    path_to_id: dict[frozenset[str], int] = {}
    path_ids = [
        path_to_id.setdefault(block.element.path, len(path_to_id)) for block in blocks
    ]
    path_flags = np.array(
        [[not path.isdisjoint(names) for names in name_groups] for path in path_to_id]
    )

    words = split_words(pa.array([block.text for block in blocks], pa.string()))
    buckets = (words.hashes() >> 64 - _WORD_BITS).view(np.int64)
    flat_indices = bounds_to_segment_ids(words.bounds) << _WORD_BITS | buckets
    bag_of_words = np.bincount(
        flat_indices, minlength=len(blocks) << _WORD_BITS
    ).reshape(len(blocks), -1)

    (
        size,
        link_size,
        parent_size,
        grandparent_size,
        depth,
        ancestor_depth,
        ends_sentence,
    ) = np.array(list(map(_numeric_features, blocks))).T
    page_size = np.bincount(bounds_to_segment_ids(bounds), size)[
        bounds_to_segment_ids(bounds)
    ]
    levels_up = np.where(
        concat_ranges(0, np.diff(bounds)) > 0, np.roll(depth, 1) - ancestor_depth, 0
    )
    _, parent_ids = np.unique(
        [id(block.element.parent) for block in blocks], return_inverse=True
    )
    sibling_size = np.bincount(parent_ids, size - link_size)[parent_ids]
    size_ratios = [
        part / page_size for part in (size, sibling_size, parent_size, grandparent_size)
    ]
    size_features = [np.log(size) / 3 - 1, link_size / size, *size_ratios]
    depth_features = [
        np.minimum(levels, 4) / 2 for levels in (levels_up, depth - ancestor_depth)
    ]
    structural_features = np.transpose([*size_features, ends_sentence, *depth_features])
    columns = [
        path_flags[path_ids],
        bag_of_words / (words.counts[:, None] + 8),
        structural_features,
    ]
    return np.hstack(columns, dtype=np.float32), bounds


def label(weights: Weights, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Predict whether each block is article content."""
    labels = np.zeros(len(features), bool)
    for indices, valid_mask in _iter_padded_batches(bounds, 8192):
        labels[indices[valid_mask]] = (
            forward(weights, features[indices].swapaxes(1, 2), valid_mask)[0][
                valid_mask
            ]
            > 0
        )
    return labels


def train(
    features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> Weights:
    """Train the network on labelled blocks with cross-entropy loss."""
    rng = np.random.default_rng(seed)
    weights = neural.init_recurrent_weights(rng, _VECTOR, _STATE, gates=4)
    weights["embedding"] = neural.init_weight_matrix(rng, _VECTOR, features.shape[1])
    weights["output"] = neural.init_weight_matrix(rng, 1, 2 * _STATE + _VECTOR)
    optimizer = neural.Adam(weights)

    batches = list(_iter_padded_batches(bounds, 2048))
    batch_order = np.concatenate(
        [rng.permutation(len(batches)) for _ in range(0, steps, len(batches))]
    )
    for step, batch_index in enumerate(batch_order):
        indices, valid_mask = batches[batch_index]
        logits, backward = forward(
            weights, features[indices].swapaxes(1, 2), valid_mask
        )
        errors = (neural.sigmoid(logits) - labels[indices]) * valid_mask
        optimizer.step(
            backward(errors / errors.size), 0.03 * (1 - step / len(batch_order))
        )
    return weights


def forward(
    weights: Weights, inputs: np.ndarray, valid_mask: np.ndarray
) -> neural.Pass:
    """Return each block's logit and a backward function that computes the weight gradients."""
    embedded = weights["embedding"] @ inputs
    mask = valid_mask[:, None].astype(inputs.dtype)
    states, lstm_backward = neural.bidirectional(neural.lstm, weights, embedded, mask)
    hidden = np.concatenate([states, embedded], axis=1)

    def backward(d_logits: np.ndarray) -> Weights:
        d_states, d_skip = np.split(
            weights["output"].T * d_logits[:, None], [states.shape[1]], 1
        )
        d_embedded, gradients = lstm_backward(d_states)
        gradients["output"] = neural.outer_sum(d_logits[:, None], hidden)
        return gradients | {"embedding": neural.outer_sum(d_embedded + d_skip, inputs)}

    return (weights["output"] @ hidden)[:, 0], backward


def _numeric_features(block: Block) -> tuple:
    text, link_size, element, ancestor_depth = block
    ancestor_sizes = element.parent.size, element.parent.parent.size
    return (
        len(text),
        link_size,
        *ancestor_sizes,
        element.depth,
        ancestor_depth,
        text[-1] in ".!?",
    )


def _iter_padded_batches(
    bounds: np.ndarray, max_blocks: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch whole pages by length, yielding block indices and a mask that is false for padding."""
    lengths = np.diff(bounds)
    pages = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(pages):
        max_length = lengths[pages[0]]
        batch, pages = np.split(pages, [max(max_blocks // max_length, 1)])
        timesteps = np.arange(max_length)[:, None]
        yield bounds[batch] + np.minimum(
            timesteps, lengths[batch] - 1
        ), timesteps < lengths[batch]
