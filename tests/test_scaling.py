"""Tests that the operators for large or skewed groups match single-task reference results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    percentile,
    pmod,
    row_number,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from panelspark.operators.cell_search import find_approximate_neighbours
from panelspark.operators.neighbours import find_nearest_neighbours
from panelspark.operators.ordering import with_row_numbers
from panelspark.operators.quantiles import exact_quantiles
from panelspark.operators.scaling import (
    broadcast_if_small,
    repartition_with_salt,
    top_per_group,
    with_group_totals,
)
from tests.compare import assert_rows, physical_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows in one group, a single-row group and many ties."""
    row_id = col("id")
    group_key = when(row_id == 1, -1).when(row_id % 2 == 0, 0).otherwise(row_id % 7)
    value = when(row_id % 3 == 0, 500).otherwise(pmod(xxhash64(row_id), lit(1_000)))
    return spark.range(20_000, numPartitions=6).withColumns(
        {"key": group_key, "value": value}
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_match_window_across_range_partitions(skewed, configure, keys):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*keys)
    expected = {
        "position": row_number().over(window.orderBy(*order_by)),
        "running_value": F.sum("value").over(window.orderBy(*order_by)),
        "group_value": F.sum("value").over(window),
        "group_rows": F.count("*").over(window),
    }
    actual = with_row_numbers(skewed, order_by, keys=keys, sums=["value"])
    assert_rows(
        actual.select("id", *expected),
        collect_rows(skewed.select("id", *expected.values())),
    )


@pytest.mark.parametrize(
    "limit, join", [(100_000, "SortMergeJoin"), (10**6, "BroadcastHashJoin")]
)
def test_broadcasts_only_within_threshold(skewed, configure, limit, join):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined = skewed.join(
        broadcast_if_small(skewed.select("id").distinct(), limit), "id"
    )
    assert join in physical_plan(joined)
    assert_rows(joined, collect_rows(skewed))


def test_salted_repartition_splits_hot_key_after_join(spark, skewed):
    salted = repartition_with_salt(
        skewed.join(skewed.select("id"), "id"), ["key"], "id"
    )
    sizes = [
        row["count"] for row in salted.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 2 * sum(sizes) / spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("count, salted", [(1_000, False), (1_001, True)])
def test_top_per_group_uses_salting_for_large_limits(skewed, count, salted):
    order_by = [desc("value"), "id"]
    rank = row_number().over(Window.partitionBy("key").orderBy(*order_by))
    expected = skewed.withColumn("rank_no", rank).where(col("rank_no") <= count)
    actual = top_per_group(skewed, ["key"], order_by, count)
    assert (physical_plan(actual).count(") Exchange") == 2) == salted
    assert_rows(actual, collect_rows(expected))


def test_group_totals_match_window_sum(skewed):
    actual = with_group_totals(skewed, ["key"], "id", total="value").select(
        "id", "total"
    )
    assert_rows(
        actual,
        collect_rows(
            skewed.select("id", F.sum("value").over(Window.partitionBy("key")))
        ),
    )


@pytest.mark.parametrize("accuracy", [10, 2_000])
def test_quantiles_are_exact_for_any_group_size_and_sketch_accuracy(
    spark, skewed, accuracy
):
    small_group_columns = {
        "key": floor(sqrt("id") * 2) + 10,
        "value": F.hash("id").cast("bigint"),
    }
    df = skewed.union(
        spark.range(5_000, numPartitions=3).withColumns(small_group_columns)
    )
    probabilities = {f"p{i}": p for i, p in enumerate([0, 0.25, 0.5, 0.75, 0.99, 1])}
    percentile_exprs = (percentile("value", p) for p in probabilities.values())
    expected = collect_rows(df.groupBy("key").agg(F.count("*"), *percentile_exprs))
    assert_rows(
        exact_quantiles(df, ["key"], "value", probabilities, accuracy), expected
    )


@pytest.mark.parametrize("rows, copies", [(1, 0), (3, 0), (600, 0), (600, 300)])
def test_nearest_neighbours_match_brute_force_across_blocks(spark, rows, copies):
    points = np.random.default_rng(rows).random((rows, 4)) ** 3
    points[:copies] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = spark.createDataFrame(
        pd.DataFrame({"id": range(rows), "vector": points.tolist()})
    )
    similarities = points @ points.T
    expected = [
        (row, rank, float(similarity))
        for row in range(rows)
        for rank, similarity in enumerate(
            sorted(np.delete(similarities[row], row))[::-1][:5], 1
        )
    ]
    actual = find_nearest_neighbours(vectors, 5, block_rows=32)
    assert_rows(actual.select("id", "rank_no", "similarity"), expected)
    assert actual.select("id", "peer").distinct().count() == len(expected)


@pytest.mark.parametrize("rows, copies", [(3, 0), (20_000, 0), (20_000, 7_000)])
def test_approximate_neighbours_have_high_recall_with_bounded_comparisons(
    spark, rows, copies
):
    rng = np.random.default_rng(rows)
    centroids = rng.lognormal(0, 2, (6, 51))
    points = centroids[rng.integers(6, size=rows)] * rng.lognormal(0, 0.5, (rows, 51))
    points[:copies] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = spark.createDataFrame(
        pa.table({"id": range(rows), "vector": points.tolist()})
    )
    result = find_approximate_neighbours(vectors, 5)
    actual = result.pairs.toArrow().to_pandas()
    k = min(5, rows - 1)
    assert len(actual.query("id != peer").drop_duplicates(["id", "peer"])) == k * rows
    assert np.allclose(
        actual.similarity, (points[actual.id] * points[actual.peer]).sum(axis=1)
    )

    sample = actual[actual.id % 20 == 0]
    kth_similarity = np.sort(points[::20] @ points.T, axis=1)[:, -k - 1]
    assert np.mean(sample.similarity >= kth_similarity[sample.id // 20] - 1e-3) >= 0.93
    assert result.comparisons_per_vector <= 3_000
