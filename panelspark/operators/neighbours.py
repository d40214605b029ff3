"""A k-nearest-neighbour self-join of unit vectors by cosine similarity.

Sampled pivots partition the space into Voronoi cells, as in Lu et al., "Efficient Processing of k
Nearest Neighbor Joins using MapReduce" (2012). Each vector is first compared with its own block of
its own cell. Those matches bound the distance to any closer neighbour, and every cell within that
radius is then searched. No candidate is missed, and no full cross join is needed.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    pandas_udf,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from panelspark.operators.scaling import top_per_group
from panelspark.sources.workspace import materialize

MAX_PIVOTS = 8192
_EPSILON = 1e-9
_MATCH_COLUMNS = ["id", "peer", "similarity"]


def find_nearest_neighbours(
    vectors: DataFrame, k: int, tolerance: float = _EPSILON, block_rows: int = 2048
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each (``id``, ``vector``) row, excluding itself.

    Returns ``id``, ``peer``, ``similarity`` and ``rank_no``. No omitted neighbour exceeds a returned
    one's similarity by more than ``tolerance``, which lets a dense group of near-duplicates be
    resolved within its own blocks. A task compares about ``block_rows`` vectors with as many others
    at a time, regardless of cell skew.
    """
    vectors = materialize(vectors)
    pivots = _sample_pivots(vectors)
    blocks = _assign_blocks(vectors, pivots, block_rows)
    local_matches = materialize(_search_own_block(blocks, pivots, k, tolerance))
    matches = _search_other_blocks(local_matches, k, block_rows).unionByName(
        local_matches.select(*_MATCH_COLUMNS)
    )
    candidates = matches.select("id", inline(arrays_zip("peer", "similarity")))
    neighbours = candidates.where(col("peer") != col("id"))
    return top_per_group(neighbours, ["id"], [desc("similarity"), "peer"], k)


def _sample_pivots(vectors: DataFrame) -> np.ndarray:
    num_pivots = min(MAX_PIVOTS, math.isqrt(vectors.count()) // 2 + 1)
    sample = vectors.orderBy(xxhash64("id"), "id").select("vector").take(num_pivots)
    return np.unique(np.array([row.vector for row in sample]), axis=0)


def _pieces(df: DataFrame, output_col: str, block_rows: int) -> DataFrame:
    """Count the splits each cell needs. The result is broadcast: it has at most one row per pivot."""
    return broadcast(
        df.groupBy("cell").agg(ceil(count("*") / block_rows).alias(output_col))
    )


def _assign_blocks(
    vectors: DataFrame, pivots: np.ndarray, block_rows: int
) -> DataFrame:
    """Add the ``cell`` of each vector's nearest pivot, and its ``block`` within that cell."""

    @pandas_udf("int")
    def find_nearest_pivot(batch: pd.Series) -> pd.Series:
        chunks = (
            batch.iloc[start : start + block_rows]
            for start in range(0, len(batch), block_rows)
        )
        nearest = [_similarity_matrix(chunk, pivots).argmax(axis=1) for chunk in chunks]
        return pd.Series(np.concatenate(nearest))

    assigned = vectors.select(
        "id", "vector", find_nearest_pivot("vector").alias("cell")
    )
    with_block_counts = assigned.join(_pieces(assigned, "blocks", block_rows), "cell")
    return with_block_counts.withColumn(
        "block", pmod(xxhash64("id"), col("blocks"))
    ).drop("blocks")


def _search_own_block(
    blocks: DataFrame, pivots: np.ndarray, k: int, tolerance: float
) -> DataFrame:
    """Add each vector's best in-block matches and, as ``reach``, cells that may hold closer ones."""

    def search(block: pd.DataFrame) -> pd.DataFrame:
        matches = with_best_matches(block, block, k)
        thresholds = np.stack(matches["similarity"].to_numpy()).min(axis=1) + tolerance
        return matches.assign(reach=_find_candidate_cells(block, thresholds, pivots))

    id_type = blocks.schema["id"].dataType.simpleString()
    added_fields = f"peer array<{id_type}>, similarity array<double>, reach array<int>"
    schema = f"{blocks.schema.toDDL()}, {added_fields}"
    return blocks.groupBy("cell", "block").applyInPandas(search, schema)


def _search_other_blocks(
    local_matches: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Find each vector's best matches in every other block of its candidate cells.

    A cell's queries are hashed into buckets (``lane``), and each bucket is cogrouped with each of
    the cell's blocks.
    """

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame()
        return with_best_matches(queries, candidates, k)[_MATCH_COLUMNS]

    block_key = struct("cell", "block")
    probes = local_matches.select(
        "id", "vector", block_key.alias("own"), explode("reach").alias("cell")
    )
    bucket_counts = _pieces(probes, "lanes", block_rows)
    cogroup_keys = ["cell", "block", "lane"]
    queries = (
        probes.join(_pieces(local_matches, "blocks", block_rows), "cell")
        .join(bucket_counts, "cell")
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("lane", pmod(F.hash("id"), col("lanes")))
        .where(block_key != col("own"))
        .select(*cogroup_keys, "id", "vector")
    )
    # Both sides derive from ``local_matches``; fresh aliases avoid ambiguous column references.
    candidates = (
        local_matches.join(bucket_counts, "cell")
        .withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
        .select(*(col(name).alias(name) for name in queries.columns))
    )
    cogrouped = queries.groupBy(*cogroup_keys).cogroup(
        candidates.groupBy(*cogroup_keys)
    )
    return cogrouped.applyInPandas(search, local_matches.select(*_MATCH_COLUMNS).schema)


def _similarity_matrix(vectors: pd.Series, others: np.ndarray) -> np.ndarray:
    return np.stack(vectors.to_numpy()) @ others.T


def with_best_matches(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Add each query's ``k`` most similar candidates as the arrays ``peer`` and ``similarity``.

    If there are too few candidates, a query may match itself, with a similarity of minus infinity.
    """
    similarity = _similarity_matrix(
        queries["vector"], np.stack(candidates["vector"].to_numpy())
    )
    self_indices = pd.Index(candidates["id"]).get_indexer(queries["id"])
    similarity[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf
    num_matches = min(k, len(candidates))
    top_indices = np.argpartition(similarity, -num_matches, axis=1)[:, -num_matches:]
    return queries.assign(
        peer=list(candidates["id"].to_numpy()[top_indices]),
        similarity=list(np.take_along_axis(similarity, top_indices, axis=1)),
    )


def _find_candidate_cells(
    block: pd.DataFrame, thresholds: np.ndarray, pivots: np.ndarray
) -> list:
    """For each vector, find the cells whose boundary with its own is within its search radius.

    The radius is the Euclidean distance equivalent to the vector's similarity threshold.
    """
    own_cell = block["cell"].iat[0]
    similarity = _similarity_matrix(block["vector"], pivots)
    radii = np.sqrt(2 - 2 * np.clip(thresholds, -1, 1))
    pivot_distances = np.linalg.norm(pivots - pivots[own_cell], axis=1)
    in_radius = (
        similarity[:, [own_cell]] - similarity
        <= np.outer(radii, pivot_distances) + _EPSILON
    )
    return [
        np.flatnonzero(cell_mask) for cell_mask in in_radius & (thresholds < 1)[:, None]
    ]
