"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions. Each decision, identified by the preceding bits of
its byte, has a tree of contexts: the last 0 to ``depth`` bytes. A node counts the zeros and ones
that followed its context in training. Its weighted probability is half its own Krichevsky-Trofimov
(KT) estimate plus half the product of its children's weighted probabilities, which mixes all
prunings of the tree. The tree is frozen during scoring, so document order does not matter.

The estimates depend only on counts, so the tree is built from one table of n-grams, each a byte
with its full context. Subtrees rooted at two-byte contexts are weighted on the executors. Only the
top levels above them, at most 65,536 nodes, are weighted on the driver.

Each text is padded with start markers and an end marker, which is scored like a byte. Without
training, every byte costs 8 bits. See ``scoring`` for edge case handling.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, shiftright

from panelspark.llm.arrays import sliding_uint64_view
from panelspark.llm.scoring import Model, count_events
from panelspark.llm.sizing import estimate_num_partitions
from panelspark.llm.words import to_utf8_buffer
from panelspark.sources.workspace import materialize

# Sentinel bytes that never occur in valid UTF-8.
START, END = b"\xfe", b"\xff"
_SUBTREE_DEPTH = 2
_GRAM_BYTES, _PART_BYTES = 200, 64 << 20


class _Level(NamedTuple):
    """The nodes at one tree depth. A node id encodes its decision followed by its context, most
    recent byte first, so dropping the last byte gives the parent id."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    def own_part(self) -> np.ndarray:
        """Return each node's KT estimates for 0 and 1, scaled by its mixture weight."""
        estimates = (np.stack([self.zeros, self.ones]) + 0.5) / (
            self.zeros + self.ones + 1
        )
        return self.own_share * estimates


def train_context_tree_model(
    docs_df: DataFrame,
    train_filter: Column,
    *,
    depth: int = 4,
    fold_case: bool = True,
    text_column: str = "text",
) -> Model:
    """Train on rows matching ``train_filter`` and compute byte log probabilities for all rows.

    A subtree has at most 256^(depth - 1) n-grams for any corpus, which bounds memory per task.
    With ``fold_case``, ASCII letters are lowercased.
    """
    if not _SUBTREE_DEPTH <= depth <= 6:
        raise ValueError(
            f"the depth must be from {_SUBTREE_DEPTH} to 6 bytes, not {depth}"
        )

    def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = to_utf8_buffer(
            pc.ascii_lower(texts) if fold_case else texts, START * depth, END
        )
        data = np.append(data, np.frombuffer(START * 7, np.uint8))
        ngrams = sliding_uint64_view(data)[data[depth : depth - 7] != START[0]].view(
            "<i8"
        )
        ngrams &= (1 << 8 * (depth + 1)) - 1
        return ngrams, bounds - depth * np.arange(len(bounds))

    ngrams_df = count_events(docs_df, extract_ngrams, train_filter, text_column)
    subtree_key = shiftright("key", 8 * (depth - _SUBTREE_DEPTH)).bitwiseAND(0xFFFF)
    num_partitions = estimate_num_partitions(
        ngrams_df, ngrams_df.count() * _GRAM_BYTES, _PART_BYTES
    )
    partitions = ngrams_df.withColumn(
        "part", pmod(F.hash(subtree_key), lit(num_partitions))
    )
    partitions = partitions.repartitionById(num_partitions, "part").groupBy("part")

    def compute_subtree_roots(partition: pa.Table) -> pa.Table:
        roots = [_weight_subtrees(partition, depth, bit)[0] for bit in range(8)]
        return pa.concat_tables(
            pa.table(level._asdict()).drop("own_share") for level in roots
        )

    schema = "nodes bigint, zeros double, ones double, log_weighted double"
    roots_by_parent = partitions.applyInArrow(compute_subtree_roots, schema).groupBy(
        shiftright("nodes", 8)
    )
    sums = roots_by_parent.sum("zeros", "ones", "log_weighted").toArrow()
    top_levels = _weight_top_levels(*(column.to_numpy() for column in sums.columns))
    top_levels_bc = docs_df.sparkSession.sparkContext.broadcast(top_levels)

    def score_ngrams(partition: pa.Table) -> pa.Table:
        log10p = np.zeros(len(partition))
        for bit in range(8):
            leaf_ids, bit_values = _leaf_ids_and_bits(
                partition["key"].to_numpy(), depth, bit
            )
            ancestor_ids = leaf_ids >> 8 * (depth - 1)
            top_probs = top_levels_bc.value[bit_values, ancestor_ids]
            subtree_weights = top_levels_bc.value[2, ancestor_ids]
            log10p += np.log10(
                top_probs + subtree_weights * _weight_subtrees(partition, depth, bit)[1]
            )
        return partition.drop("part").append_column("log10p", pa.array(log10p))

    scores_df = partitions.applyInArrow(
        score_ngrams, "key bigint, uses bigint, seen bigint, log10p double"
    )
    return Model(extract_ngrams, materialize(scores_df))


def _leaf_ids_and_bits(
    ngrams: np.ndarray, depth: int, bit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf id and value of ``bit`` (0 is the MSB) in each n-gram's predicted byte."""
    byte = ngrams >> 8 * depth
    context = ngrams & (1 << 8 * depth) - 1
    return (byte | 256) >> 8 - bit << 8 * depth | context, byte >> 7 - bit & 1


def _weight_subtrees(
    ngrams: pa.Table, depth: int, bit: int
) -> tuple[_Level, np.ndarray]:
    """Return the subtree roots for one bit position, and its subtree probability per n-gram."""
    leaf_ids, bit_values = _leaf_ids_and_bits(ngrams["key"].to_numpy(), depth, bit)
    train_counts = ngrams["seen"].to_numpy()
    level, node_indices = _weight_level(
        leaf_ids, train_counts * (1 - bit_values), train_counts * bit_values, None
    )
    probs = level.own_part()[bit_values, node_indices]
    for _ in range(depth - _SUBTREE_DEPTH):
        level, parent_indices = _weight_level(
            level.nodes >> 8, level.zeros, level.ones, level.log_weighted
        )
        node_indices = parent_indices[node_indices]
        probs = (
            level.own_part()[bit_values, node_indices]
            + (1 - level.own_share[node_indices]) * probs
        )
    return level, probs


def _weight_top_levels(
    nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray
) -> np.ndarray:
    """Return, per depth-1 node, the top levels' terms of P(0) and P(1), and the subtree weight."""
    first_level, _ = _weight_level(nodes, zeros, ones, log_children)
    root, parent_indices = _weight_level(
        first_level.nodes >> 8,
        first_level.zeros,
        first_level.ones,
        first_level.log_weighted,
    )
    child_weights = 1 - root.own_share[parent_indices]
    top_levels = np.zeros((3, 1 << 16))
    top_levels[:2, first_level.nodes] = (
        root.own_part()[:, parent_indices] + child_weights * first_level.own_part()
    )
    top_levels[2, first_level.nodes] = child_weights * (1 - first_level.own_share)
    return top_levels


def _weight_level(
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None,
) -> tuple[_Level, np.ndarray]:
    """Aggregate rows by node id, returning the weighted level and each row's node index."""
    nodes, node_indices = np.unique(nodes, return_inverse=True)
    zeros = np.bincount(node_indices, zeros)
    ones = np.bincount(node_indices, ones)
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    log_kt -= math.log(math.pi)
    if log_children is None:
        return _Level(nodes, zeros, ones, log_kt, np.ones(len(nodes))), node_indices
    log_total = np.logaddexp(log_kt, np.bincount(node_indices, log_children))
    return (
        _Level(nodes, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)),
        node_indices,
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log gamma at positive multiples of 1/2, by lookup or, above 64, Stirling's series."""
    lookup = np.array([math.lgamma(step / 2) for step in range(1, 129)])
    result = lookup[(np.minimum(values, 64) * 2).astype(np.int64) - 1]
    large = values[values > 64]
    series = math.log(2 * math.pi) / 2 + 1 / (12 * large) - 1 / (360 * large**3)
    result[values > 64] = (large - 0.5) * np.log(large) - large + series
    return result
