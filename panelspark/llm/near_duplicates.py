"""Jaccard similarity self-join on word shingles, using an LSH forest with exact verification.

Two documents are *linked* if their similarity meets the threshold, and *classes* are the connected
components of those links. Document pairs are never materialized as rows:

1. Identical texts are deduplicated into one *node* with a copy count.
2. Nodes are bucketed into *subtries* by the shortest signature prefix the search can use. They are
   partitioned into *blocks* of bounded size that co-locate neighbours; a large group spans many
   blocks.
3. Each pair of blocks that shares a subtrie is processed in a task, which searches the tries,
   verifies the candidates, and returns one row per linked node with its link count and local
   component root.
4. Connected components over the node-to-root edges produce the classes.

Edge cases: words are split on ASCII whitespace without normalization. A text shorter than one
shingle only matches texts with the same words; null, empty and blank texts match each other. Every
row gets a result and counts as a copy, even with a duplicate or null id. A class is identified by
its smallest id, which is null only if all its ids are null. Empty input yields an empty result.
Other columns are either ignored or passed through unchanged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from panelspark.llm.lsh_forest import SYMBOL_BYTES, LSHForest, jaccard
from panelspark.llm.words import make_text_udf, text_or_empty, to_utf8_buffer
from panelspark.operators.components import find_connected_components
from panelspark.operators.scaling import broadcast_if_small, with_group_totals
from panelspark.sources.workspace import materialize

BLOCK_NODES = 1024
# Shingles per slot of block capacity. Every node occupies at least one slot.
_SHINGLES_PER_SLOT = 512


def similarity_classes(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    *,
    block_nodes: int = BLOCK_NODES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and number of other matching rows (``n_links``).

    Counting all links among n distinct near-duplicates takes n^2 / 2 comparisons, distributed
    across tasks as matrix products. :func:`drop_near_duplicates` avoids this cost.
    """
    rows = docs.select(
        _row_key(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    search = _CandidateSearch(rows, forest, block_nodes)
    node_groups = _group_nodes_by_block(search.members)
    matches = search.verify(
        _build_block_pairs(node_groups, node_groups, own=node_groups)
    )

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = _with_classes(search.nodes, _resolve_roots(matches)).join(
        link_counts, "node", "left"
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    text_classes = nodes.select(
        "doc.digest", col("first.doc_id").alias("class_id"), n_links
    )
    return (
        rows.select("doc.*")
        .join(text_classes, "digest")
        .select("doc_id", "class_id", "n_links")
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    *,
    block_nodes: int = BLOCK_NODES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each similarity class, preserving all columns.

    Classes match those of :func:`similarity_classes`. The first pass compares each block in a
    subtrie with itself and one hub block. Only nodes still outside the subtrie's largest class are
    then compared with all the others, so runtime is linear in the size of a near-duplicate group.
    """
    row_key = _row_key(id_column, text_column)
    rows = docs.select(row_key, text_or_empty(text_column).alias("text"))
    search = _CandidateSearch(rows, forest, block_nodes)

    node_groups = _group_nodes_by_block(search.members)
    subtrie_stats = node_groups.groupBy("subtrie").agg(
        F.min("block").alias("hub"), count("*").alias("cells")
    )
    # Materialize the aggregates before joining back; otherwise a skewed subtrie cannot be split.
    node_groups = materialize(node_groups.join(materialize(subtrie_stats), "subtrie"))
    first_pass_pairs = _build_block_pairs(
        node_groups, node_groups.filter("block = hub AND cells > 1"), own=node_groups
    )
    roots = _resolve_roots(search.verify(first_pass_pairs))

    pending_groups = node_groups.filter("cells > 2 AND block != hub")
    members = pending_groups.select("subtrie", "block", explode("nodes").alias("node"))
    members = members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    class_sizes = members.groupBy("subtrie", "root").count()
    largest_classes = class_sizes.groupBy("subtrie").agg(
        F.max(struct("count", "root")).root.alias("largest")
    )
    unresolved_nodes = members.join(
        broadcast_if_small(largest_classes), "subtrie"
    ).filter("root != largest")
    second_pass_matches = search.verify(
        _build_block_pairs(_group_nodes_by_block(unresolved_nodes), pending_groups)
    )
    roots = _resolve_roots(second_pass_matches.select("node", "root").union(roots))

    canonical_keys = (
        _with_classes(search.nodes, roots).filter("doc = first").select("doc")
    )
    canonical_docs = docs.select(struct("*").alias("row"), row_key).join(
        canonical_keys, "doc", "left_semi"
    )
    return canonical_docs.dropDuplicates(["doc"]).select("row.*")


class _CandidateSearch:
    """LSH index of a corpus's ``nodes``; ``members`` maps them to shared subtries and blocks."""

    def __init__(self, rows: DataFrame, forest: LSHForest, block_nodes: int):
        self.forest = forest
        self.nodes = _build_nodes(rows, forest)
        leaves = self.nodes.select(
            "node", "places", explode(_subtrie_keys(forest)).alias("subtrie")
        )
        subtrie_stats = leaves.groupBy("subtrie").agg(F.min("node"), count("*"))
        shared_subtries = (
            subtrie_stats.toDF("subtrie", "least", "size")
            .filter("size > 1")
            .drop("size")
        )
        members = materialize(
            leaves.join(broadcast_if_small(shared_subtries), "subtrie")
        )

        assignments = members.groupBy("node", "places").agg(
            F.min("least").alias("home")
        )
        assignments = with_group_totals(assignments, ["home"], "node", load="places")
        salt = pmod(xxhash64("node"), ceil(col("load") / block_nodes))
        blocks = materialize(
            assignments.select("node", xxhash64("home", salt).alias("block"))
        )
        self.members = members.join(blocks, "node").select("subtrie", "block", "node")

        assigned_nodes = self.nodes.join(blocks, "node")
        texts = rows.join(
            broadcast_if_small(assigned_nodes.select("doc")), "doc", "left_semi"
        )
        texts = texts.dropDuplicates(["doc"]).join(assigned_nodes, "doc")
        self._texts = materialize(
            texts.select("node", "block", "copies", "labels", "text")
        )

    def verify(self, block_pairs: DataFrame) -> DataFrame:
        """Return each linked ``node``, its ``links`` count and local ``root``, per block pair."""
        forest = self.forest
        grouped = block_pairs.join(self._texts, "node").groupBy("left", "right")
        schema = "node bigint, links bigint, root bigint"
        return materialize(
            grouped.applyInArrow(
                lambda block_pair: _verify_candidates(block_pair, forest), schema
            )
        )


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key of id and text digest that sorts by ascending id, nulls last."""
    doc_id = col(id_column)
    digest = unhex(sha2(text_or_empty(text_column), 256))
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        digest.alias("digest"),
    )
    return struct(*fields).alias("doc")


def _build_nodes(rows: DataFrame, forest: LSHForest) -> DataFrame:
    """Build one ``node`` per distinct text.

    Each has its smallest row key (``doc``), row count (``copies``), MinHash signature (``labels``)
    and block slot usage (``places``).
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, bounds = forest.shingles(texts)
        signatures = [row.tobytes() for row in forest.labels(shingles, bounds)]
        slots = np.maximum(np.diff(bounds) / _SHINGLES_PER_SLOT, 1)
        return pa.StructArray.from_arrays([signatures, slots], ["labels", "places"])

    sketch = make_text_udf(compute_sketches, "labels binary, places double")(
        "text"
    ).alias("sketch")
    grouped = rows.select("doc", sketch).groupBy("doc.digest")
    nodes = grouped.agg(F.min("doc"), count("*"), first("sketch"))
    nodes = nodes.toDF("digest", "doc", "copies", "sketch")
    node_id = monotonically_increasing_id().alias("node")
    return materialize(nodes.select(node_id, "doc", "copies", "sketch.*"))


def _subtrie_keys(forest: LSHForest) -> Column:
    signature_bytes = forest.depth * SYMBOL_BYTES
    prefix_bytes = forest.prefix_lengths()[-1] * SYMBOL_BYTES
    prefixes = (
        substring("labels", tree * signature_bytes + 1, prefix_bytes)
        for tree in range(forest.trees)
    )
    return array(*(xxhash64(lit(tree), prefix) for tree, prefix in enumerate(prefixes)))


def _group_nodes_by_block(members: DataFrame) -> DataFrame:
    """Collect ``nodes`` per subtrie and block. Each list is bounded by the block size."""
    return members.groupBy("subtrie", "block").agg(collect_list("node").alias("nodes"))


def _build_block_pairs(
    node_groups: DataFrame, other_groups: DataFrame, own: DataFrame | None = None
) -> DataFrame:
    """Build (``left`` block, ``right`` block, ``node``) rows for comparing groups within a subtrie.

    ``node_groups`` are paired with ``other_groups`` from different blocks. Groups in ``own`` are
    paired with themselves.
    """
    other_groups = other_groups.select("subtrie", "block", "nodes").toDF(
        "subtrie", "other", "other_nodes"
    )
    group_pairs = node_groups.join(other_groups, "subtrie").filter("block != other")
    block_pairs = group_pairs.select(
        least("block", "other").alias("left"),
        greatest("block", "other").alias("right"),
        concat("nodes", "other_nodes").alias("nodes"),
    )
    if own is not None:
        block_pairs = block_pairs.union(own.select("block", "block", "nodes"))
    nodes = array_distinct(flatten(collect_list("nodes")))
    return block_pairs.groupBy("left", "right").agg(explode(nodes).alias("node"))


def _verify_candidates(block_pair: pa.Table, forest: LSHForest) -> pa.Table:
    block_pair = block_pair.sort_by("node").combine_chunks().to_batches()[0]
    nodes, blocks, copies = (
        block_pair[name].to_numpy() for name in ("node", "block", "copies")
    )
    left, right = (
        np.flatnonzero(blocks == block_pair[side][0].as_py())
        for side in ("left", "right")
    )

    signatures = to_utf8_buffer(block_pair["labels"])[0].view(np.uint16)
    adjacency = forest.candidates(signatures, left, right) & (left[:, None] != right)
    adjacency &= (
        jaccard(*forest.shingles(block_pair["text"]), left, right) >= forest.threshold
    )

    link_counts = np.zeros(len(block_pair), np.int64)
    link_counts[left], link_counts[right] = (
        adjacency @ copies[right],
        copies[left] @ adjacency,
    )
    roots = nodes[_min_connected_rows(adjacency, left, right, len(block_pair))]
    return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _min_connected_rows(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the smallest row index in each row's connected component within a block pair."""
    roots = np.arange(n_rows, dtype=np.int32)
    while True:
        previous_roots = roots.copy()
        roots[left] = np.minimum(
            roots[left], np.where(adjacency, roots[right], n_rows).min(axis=1)
        )
        roots[right] = np.minimum(
            roots[right], np.where(adjacency, roots[left, None], n_rows).min(axis=0)
        )
        roots = roots[roots]
        if np.array_equal(roots, previous_roots):
            return roots


def _resolve_roots(edges: DataFrame) -> DataFrame:
    return find_connected_components(
        edges.filter("node != root").select("node", "root").distinct()
    )


def _with_classes(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the row key of the canonical document in each node's class as ``first``."""
    nodes = nodes.select("node", "doc", "copies").join(roots, "node", "left")
    nodes = nodes.withColumn("root", coalesce("root", "node"))
    return with_group_totals(nodes, ["root"], "node", F.min, first="doc")
