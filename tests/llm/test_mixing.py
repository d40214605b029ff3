"""Test water-filling on hand-computed cases and check that sampling approximates the targets."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from panelspark.llm.mixing import mix_sources, water_fill, with_repetitions
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import make_df_with_conflicting_columns, split_on_whitespace


@pytest.mark.parametrize(
    ("scale", "targets"),
    [
        (0.1, [62.5, 25.0, 12.5]),
        (0.5, [200.0, 200.0, 100.0]),
        # Redistributing the first source's excess pushes the second source over its cap.
        (1.5, [200.0, 400.0, 900.0]),
        (3.0, [200.0, 400.0, 1400.0]),
        (0.0, [0.0, 0.0, 0.0]),
    ],
)
def test_water_fill_redistributes_excess_by_weight_within_caps(spark, scale, targets):
    rows = [(100, 5.0), (200, 2.0), (700, 1.0)]
    result_df = water_fill(
        spark.createDataFrame(rows, "source_size long, weight double"), scale, 2
    )
    assert_rows(result_df, [(*row, target) for row, target in zip(rows, targets)])


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    docs_df = make_df_with_conflicting_columns(
        spark,
        [
            (doc_id, "w " * 100, source)
            for doc_id, source in enumerate([None, "a", "B", "", "é"])
        ],
    )
    targets_df = with_repetitions(docs_df, [5, 2, 1], scale=0.3).select(
        "source", "target"
    )
    assert_rows(
        targets_df, [("", 50.0), ("B", 20.0), ("a", 10.0), ("é", 50.0), (None, 20.0)]
    )


def test_sampling_is_deterministic_and_approximates_source_targets(spark):
    rng = random.Random(9)
    sizes = [int(rng.lognormvariate(4, 1)) for _ in range(600)]
    sources = ["hot", "hot", "hot", "b", None, "unweighed"]
    docs_df = make_df_with_conflicting_columns(
        spark,
        [
            (doc_id, "w " * size, sources[doc_id % 6])
            for doc_id, size in enumerate(sizes)
        ],
    )
    weights = {"hot": 2, "b": 1.5, None: 1}

    def collect_sampling_plan(df, seed):
        plan_df = with_repetitions(df, weights, max_epochs=3, seed=seed)
        return sorted(
            collect_rows(plan_df.select("doc_id", "source", "target", "size", "copies"))
        )

    baseline = collect_sampling_plan(docs_df, 0)
    assert (
        baseline
        == collect_sampling_plan(docs_df.repartition(5), 0)
        != collect_sampling_plan(docs_df, 1)
    )
    for source in set(sources):
        source_rows = [row for row in baseline if row[1] == source]
        assert source_rows[0][2] == pytest.approx(
            sum(sizes) * weights.get(source, 0) / 4.5
        )
        assert sum(size * copies for *_, size, copies in source_rows) == pytest.approx(
            source_rows[0][2], rel=0.005
        )
        assert (
            max(row[4] for row in source_rows) - min(row[4] for row in source_rows) <= 1
        )


def test_handles_edge_case_rows(odd_docs, odd_rows):
    options = {"weights": [5, 2, 1], "scale": 1.5, "max_epochs": 2}
    sampling_plan = with_repetitions(odd_docs, **options)
    sampling_plan = collect_rows(
        sampling_plan.select("doc_id", "text", "source", "size", "copies")
    )
    assert Counter(row[:4] for row in sampling_plan) == Counter(
        (*row, len(split_on_whitespace(row[1]))) for row in odd_rows
    )
    assert all(0 <= row[4] <= 2 for row in sampling_plan)

    mixed_df = mix_sources(odd_docs, **options)
    assert mixed_df.columns == odd_docs.columns
    unchanged_df = mixed_df.filter(
        (col("size") == "extra") & (col("copies") == "extra")
    )
    expected = [row[:3] for row in sampling_plan for _ in range(row[4])]
    assert_rows(unchanged_df.select("doc_id", "text", "source"), expected)
