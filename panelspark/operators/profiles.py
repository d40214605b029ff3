"""Places compared by their mix of categories, whatever their size."""

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from panelspark.operators.cell_search import find_approximate_neighbours
from panelspark.operators.facts import sum_by
from panelspark.operators.scaling import evaluate_once
from panelspark.sources.workspace import materialize


class ClusteringResult(NamedTuple):
    """The ``members`` of all clusters, and the ``profiles`` that describe the clusters."""

    members: DataFrame
    profiles: DataFrame


def _l2_norm(vector: Column) -> Column:
    return sqrt(
        aggregate(vector, lit(0.0), lambda squares, value: squares + value * value)
    )


def _compute_category_shares(facts: DataFrame) -> tuple[DataFrame, Column]:
    """Each producing place's ``qty`` and ``shares``, and the categories that the shares follow."""
    sums = materialize(
        sum_by(facts, "entity_code", "category").drop("amount").filter("qty > 0")
    )
    categories = sums.agg(sort_array(collect_set("category"))).scalar()
    places = sums.groupBy("entity_code").agg(
        F.sum("qty").alias("qty"),
        map_from_entries(collect_list(struct("category", "qty"))).alias("own"),
    )
    shares = transform(
        "categories", lambda name: coalesce(col("own")[name], lit(0)) / col("qty")
    )
    listed = evaluate_once(places, categories=categories)
    return listed.select("entity_code", "qty", shares.alias("shares")), categories


def find_similar_entities(
    facts: DataFrame, count: int = 5, tolerance: float = 1e-3
) -> DataFrame:
    """Each place's closest peers by the cosine of their category quantities.

    Nearly all peers are within ``tolerance`` of the place's true last one.
    """
    places, _ = _compute_category_shares(facts)
    unit = transform("shares", lambda share: share / col("length"))
    vectors = evaluate_once(places, length=_l2_norm(col("shares"))).select(
        col("entity_code").alias("id"), unit.alias("vector")
    )
    return find_approximate_neighbours(vectors, count, tolerance).pairs.select(
        col("id").alias("entity_code"),
        col("rank_no").alias("peer_rank"),
        col("peer").alias("peer_code"),
        "similarity",
    )


def _assign_clusters(places: DataFrame, clusters: int, seed: int) -> DataFrame:
    place_count = places.count()
    if not place_count:
        return places.withColumn("cluster_no", lit(0))
    # The seeding samples partition by partition. With a layout that depends on the data alone,
    # the same data gives the same clusters on any cluster of machines.
    partitions = math.isqrt(place_count) // 12 + 1
    arranged = places.repartition(partitions, "entity_code").sortWithinPartitions(
        "entity_code"
    )
    points = materialize(arranged).withColumn(
        "features", array_to_vector(col("shares"))
    )
    k_means = KMeans(
        k=clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster_no"
    )
    return k_means.fit(points).transform(points).drop("features")


def cluster_by_category_mix(
    facts: DataFrame, clusters: int = 6, seed: int = 1
) -> ClusteringResult:
    """Group places into service profiles by k-means on their category shares."""
    places, categories = _compute_category_shares(facts)
    assigned = _assign_clusters(places, clusters, seed)
    # One row per cluster and category.
    means = materialize(
        assigned.select("cluster_no", posexplode("shares").alias("at", "share"))
        .groupBy("cluster_no", "at")
        .agg(F.count("*").alias("entities"), avg("share").alias("mean_share"))
    )
    in_order = sort_array(collect_list(struct("at", "mean_share")))["mean_share"]
    centres = means.groupBy("cluster_no").agg(in_order.alias("centre"))
    distance = _l2_norm(zip_with("shares", "centre", lambda share, mean: share - mean))
    members = assigned.join(broadcast(centres), "cluster_no")
    category = get(categories, col("at")).alias("category")
    return ClusteringResult(
        members.select("entity_code", "qty", "cluster_no", distance.alias("distance")),
        means.select("cluster_no", "entities", category, "mean_share"),
    )
