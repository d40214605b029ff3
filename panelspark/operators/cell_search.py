"""An approximate k-nearest-neighbour self-join of unit vectors, in roughly linear time.

A random projection tree recursively splits the vectors in half along high-variance directions until
each leaf cell reaches a target size. Vectors are compared only within their cell. Trees are added
until the target recall is met, as measured by a brute-force search on a sample of the vectors.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    desc,
    inline,
    lit,
    pandas_udf,
    pmod,
    struct,
    xxhash64,
)

from panelspark.operators.neighbours import with_best_matches, find_nearest_neighbours
from panelspark.operators.scaling import top_per_group
from panelspark.sources.workspace import materialize

# Trees are fitted on a bounded sample. Beyond the maximum depth, cells are split at random.
_MAX_LEVELS, _SAMPLE_PER_CELL = 14, 16
_PROBES, _MAX_TREES = 256, 12


class NeighbourSearchResult(NamedTuple):
    """Neighbour ``pairs`` (``id``, ``peer``, ``similarity``, ``rank_no``) and the search cost."""

    pairs: DataFrame
    comparisons_per_vector: float


def find_approximate_neighbours(
    vectors: DataFrame,
    k: int,
    tolerance: float = 1e-3,
    target_recall: float = 0.97,
    rows_per_cell: int = 1024,
) -> NeighbourSearchResult:
    """Find ``k`` approximate neighbours per (``id``, ``vector``) row, with exact cosine similarity.

    The fraction of neighbours within ``tolerance`` of the true k-th similarity is roughly
    ``target_recall`` or higher. Falls back to exact search if the trees do not reach that recall.
    """
    vectors = materialize(vectors)
    num_vectors = vectors.count()
    depth = math.ceil(math.log2(max(num_vectors / rows_per_cell, 1)))
    effective_k = min(k, max(num_vectors - 1, 0))
    if not depth:
        return NeighbourSearchResult(
            _top_k_pairs(_search_cells(vectors, lit(True), k), k), num_vectors
        )

    sample = _sample_vectors(
        vectors, num_vectors, max(_SAMPLE_PER_CELL << min(depth, _MAX_LEVELS), 4096)
    )
    thresholds = materialize(_exact_kth_similarities(vectors, sample[:_PROBES], k))
    neighbours = None
    for tree_no in range(1, _MAX_TREES + 1):
        candidates = _search_cells(vectors, _assign_cell(sample, depth, tree_no), k)
        neighbours = materialize(
            _top_k_pairs(
                (
                    candidates.union(neighbours.drop("rank_no"))
                    if neighbours
                    else candidates
                ),
                k,
            )
        )
        num_hits = (
            neighbours.join(broadcast(thresholds), "id")
            .where(f"similarity >= bar - {tolerance}")
            .count()
        )
        if (
            num_hits >= target_recall * effective_k * thresholds.count()
            and neighbours.count() == effective_k * num_vectors
        ):
            return NeighbourSearchResult(neighbours, tree_no * num_vectors / 2**depth)
    return NeighbourSearchResult(
        find_nearest_neighbours(vectors, k, tolerance), num_vectors
    )


def _sample_vectors(
    vectors: DataFrame, num_vectors: int, sample_size: int
) -> pd.DataFrame:
    bucket = pmod(xxhash64("id"), lit(num_vectors))
    return (
        vectors.where(bucket < sample_size).orderBy(bucket, "id").toArrow().to_pandas()
    )


def _assign_cell(sample: pd.DataFrame, depth: int, seed: int) -> Column:
    """Fit a tree and assign each vector to a cell. Small jitter splits identical vectors evenly."""
    rng = np.random.default_rng(seed)
    fitted_depth = min(depth, _MAX_LEVELS)
    points = np.stack(sample["vector"].to_numpy())
    jitters = rng.random(len(points)) * 1e-9
    directions = np.zeros((1 << fitted_depth, points.shape[1]))
    split_values = np.zeros(1 << fitted_depth)
    indices_by_node = {1: np.arange(len(points))}
    for node in range(1, 1 << fitted_depth):
        indices = indices_by_node.pop(node)
        subsample = points[rng.choice(indices, 32)]
        subsample -= subsample.mean(axis=0)
        directions[node] = rng.normal(size=32) @ subsample @ subsample.T @ subsample
        projections = points[indices] @ directions[node] + jitters[indices]
        split_values[node] = np.median(projections)
        indices_by_node[2 * node], indices_by_node[2 * node + 1] = np.array_split(
            indices[np.argsort(projections)], 2
        )

    @pandas_udf("long")
    def find_leaf(batch: pd.Series, jitter: pd.Series) -> pd.Series:
        rows = np.stack(batch.to_numpy())
        nodes = np.ones(len(batch), np.int64)
        for _ in range(fitted_depth):
            projections = (
                np.einsum("ij,ij->i", rows, directions[nodes]) + jitter.to_numpy()
            )
            nodes = 2 * nodes + (projections > split_values[nodes])
        return pd.Series(nodes)

    id_hash = pmod(xxhash64(lit(seed), "id"), lit(1 << 40))
    return struct(
        find_leaf("vector", id_hash * (1e-9 / (1 << 40))),
        id_hash % (1 << depth - fitted_depth),
    )


def _search_cells(vectors: DataFrame, cell: Column, k: int) -> DataFrame:
    def search_cell(cell_vectors: pd.DataFrame) -> pd.DataFrame:
        return with_best_matches(cell_vectors, cell_vectors, k)[
            ["id", "peer", "similarity"]
        ]

    cells = vectors.withColumn("cell", xxhash64(cell)).groupBy("cell")
    return _explode_pairs(
        cells.applyInPandas(search_cell, _neighbour_list_schema(vectors))
    )


def _exact_kth_similarities(
    vectors: DataFrame, probes: pd.DataFrame, k: int
) -> DataFrame:
    """Return each probe's similarity to its exact k-th nearest neighbour as ``bar``."""

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield with_best_matches(probes, batch, k)[["id", "peer", "similarity"]]

    neighbours = _top_k_pairs(
        _explode_pairs(
            vectors.mapInPandas(search_partition, _neighbour_list_schema(vectors))
        ),
        k,
    )
    return neighbours.groupBy("id").agg(F.min("similarity").alias("bar"))


def _neighbour_list_schema(vectors: DataFrame) -> str:
    id_type = vectors.schema["id"].dataType.simpleString()
    return f"id {id_type}, peer array<{id_type}>, similarity array<double>"


def _explode_pairs(neighbour_lists: DataFrame) -> DataFrame:
    return neighbour_lists.select("id", inline(arrays_zip("peer", "similarity"))).where(
        "peer != id"
    )


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    distinct_pairs = pairs.groupBy("id", "peer").agg(
        F.max("similarity").alias("similarity")
    )
    return top_per_group(distinct_pairs, ["id"], [desc("similarity"), "peer"], k)
