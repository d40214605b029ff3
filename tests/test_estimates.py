"""Test approximate queries and ML models against exact results or holdout months."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from panelspark.operators import forecasts, sketches
from panelspark.operators.facts import fact_month_index
from panelspark.plans import exploration, inputs, trends
from panelspark.sources.store import Table
from panelspark.sources.tables import read_table
from tests.compare import assert_rows, collect_rows, read_table_rows

ENTITY_CATEGORY_KEYS = ["entity_code", "category"]
MONTH_KEYS = ["ref_year", "ref_month"]


def load_detail_facts(data_dir: str) -> list[dict]:
    return [
        {**fact, "qty": fact["qty"] or 0, "amount": fact["amount"] or 0}
        for fact in read_table_rows(data_dir, "production")
        if 1 <= fact["ref_month"] <= 12
        and fact["category"] != "Total"
        and str(fact["entity_name"]).lower() != "total"
    ]


def load_coded_facts(data_dir: str) -> pd.DataFrame:
    facts = pd.DataFrame(
        load_detail_facts(data_dir),
        columns=[*ENTITY_CATEGORY_KEYS, *MONTH_KEYS, "qty", "amount"],
    )
    return facts.dropna().astype({"qty": "int64"})


def compute_category_mixes(data_dir: str) -> pd.DataFrame:
    totals = (
        load_coded_facts(data_dir)
        .groupby(ENTITY_CATEGORY_KEYS)
        .qty.sum()
        .clip(lower=0)
        .unstack(fill_value=0)
    )
    return totals[totals.sum(axis=1) > 0]


def split_monthly_totals(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split monthly totals with positive quantity into training and holdout sets, in month order."""
    totals = (
        load_coded_facts(data_dir)
        .groupby([*ENTITY_CATEGORY_KEYS, *MONTH_KEYS], as_index=False)
        .sum()
        .query("qty > 0")
    )
    is_train = totals.ref_year * 100 + totals.ref_month <= 202510
    return totals[is_train], totals[~is_train]


def test_active_entity_counts_are_within_five_percent(spark, data_dir):
    active_codes = defaultdict(set)
    for fact in load_coded_facts(data_dir).query("qty > 0").itertuples():
        year, month = fact.ref_year, fact.ref_month
        for grain in [
            ("month", year, month),
            ("year", year, None),
            ("all", None, None),
        ]:
            active_codes[fact.category, *grain].add(fact.entity_code)
    rows = collect_rows(exploration.approx_active_entities(spark, data_dir))
    exact_counts = {key: len(codes) for key, codes in active_codes.items()}
    assert {row[:4]: row[4] for row in rows} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_cell_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    values_by_category = defaultdict(list)
    for fact in load_detail_facts(data_dir):
        if fact["qty"] > 0:
            values_by_category[fact["category"]].append(fact["qty"])
    rows = collect_rows(exploration.approx_cell_percentiles(spark, data_dir))
    assert len(rows) == 5 * len(values_by_category)
    for category, pctl, count, qty in rows:
        sorted_values = sorted(values_by_category[category])
        min_rank = max(math.floor(count * (pctl - 0.5) / 100), 1)
        max_rank = min(math.ceil(count * (pctl + 0.5) / 100) + 1, count)
        assert (
            count == len(sorted_values)
            and sorted_values[min_rank - 1] <= qty <= sorted_values[max_rank - 1]
        )


def assert_heavy_hitters(result: pd.DataFrame, facts: pd.DataFrame):
    assert set(result.category) == set(facts.category)
    for category, category_facts in facts.groupby("category"):
        exact_totals = category_facts.groupby("entity_code").qty.sum()
        top_entities = (
            result[result.category == category]
            .sort_values("rank_no")
            .set_index("entity_code")
        )
        tolerance = exact_totals.sum() / 1000
        assert list(top_entities.rank_no) == [1, 2, 3, 4, 5][: len(exact_totals)]
        assert top_entities.est_qty.is_monotonic_decreasing and all(
            top_entities.category_qty == exact_totals.sum()
        )
        assert all(
            (top_entities.est_qty - exact_totals[top_entities.index]).abs() <= tolerance
        )
        assert all(
            exact_totals.drop(top_entities.index)
            <= exact_totals[top_entities.index].min() + 2 * tolerance
        )


def test_heavy_hitters_are_within_error_bound(spark, data_dir):
    result = exploration.approx_heavy_entities(spark, data_dir).toPandas()
    assert_heavy_hitters(result, load_coded_facts(data_dir).query("qty > 0"))


def test_heavy_hitters_with_high_cardinality_keys(spark):
    rng = np.random.default_rng(1)
    codes = np.concatenate(
        [rng.zipf(1.2, 30_000) % 9_000, rng.integers(0, 9_000, 30_000)]
    )
    facts = pd.DataFrame({"category": np.repeat(["skewed", "flat"], 30_000), "qty": 3})
    facts = facts.assign(entity_code=codes.astype(str)).sample(frac=1, random_state=1)
    result_df = sketches.find_heavy_hitters(spark.createDataFrame(facts))
    assert_heavy_hitters(result_df.toPandas(), facts)


def test_similar_entities_are_nearest_neighbors(spark, data_dir):
    vectors = compute_category_mixes(data_dir).astype(float)
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    cosine_matrix = pd.DataFrame(
        np.inner(unit_vectors, unit_vectors), unit_vectors.index, unit_vectors.index
    )
    result = exploration.similar_entities(spark, data_dir).toPandas()
    assert set(result.entity_code) == set(vectors.index)
    for code, peers in result.sort_values("peer_rank").groupby("entity_code"):
        assert list(peers.peer_rank) == [1, 2, 3, 4, 5] and peers.peer_code.is_unique
        similarities = cosine_matrix[code].drop(code)
        assert list(peers.similarity) == pytest.approx(
            list(similarities[peers.peer_code])
        )
        assert list(peers.similarity) == pytest.approx(
            list(similarities.nlargest(5)), abs=1e-3
        )


def test_clusters_are_compact_and_match_saved_profiles(spark, data_dir, tmp_path):
    vectors = compute_category_mixes(data_dir)
    shares = vectors.div(vectors.sum(axis=1), axis=0)
    result_df = exploration.entity_mix_clusters(spark, data_dir, tmp_path)
    assignments = result_df.toPandas().set_index("entity_code").sort_index()
    assert dict(assignments.qty) == dict(vectors.sum(axis=1))
    assert set(assignments.cluster_no) <= set(range(6))

    centroids = shares.groupby(assignments.cluster_no).mean()
    sq_distances = pd.DataFrame(
        {
            cluster_no: ((shares - centroid) ** 2).sum(axis=1)
            for cluster_no, centroid in centroids.iterrows()
        }
    )
    assigned_sq_distances = [
        sq_distances.at[code, cluster_no]
        for code, cluster_no in assignments.cluster_no.items()
    ]
    assert list(assignments.distance**2) == pytest.approx(
        assigned_sq_distances, abs=1e-12
    )
    assert sum(sq_distances.min(axis=1) >= assigned_sq_distances) >= 0.95 * len(
        assignments
    )
    assert (
        sum(assigned_sq_distances)
        <= 0.6 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )
    for profile in Table(spark, tmp_path).read().collect():
        assert profile.entities == sum(assignments.cluster_no == profile.cluster_no)
        assert profile.mean_share == pytest.approx(
            centroids.at[profile.cluster_no, profile.category]
        )
    assert_rows(
        exploration.entity_mix_clusters(spark, data_dir), collect_rows(result_df)
    )


def test_forecast_covers_every_entity_category_pair_in_training_set(spark, data_dir):
    train, holdout = split_monthly_totals(data_dir)
    actuals = holdout.set_index([*ENTITY_CATEGORY_KEYS, *MONTH_KEYS]).qty.to_dict()
    expected = [
        (*pair, *month, naive_qty, actuals.get((*pair, *month)))
        for pair, naive_qty in train.groupby(ENTITY_CATEGORY_KEYS).qty.last().items()
        for month in [(2025, 11), (2025, 12), (2026, 1)]
    ]
    forecast_df = trends.demand_forecast(spark, data_dir)
    assert_rows(forecast_df.drop("forecast_qty"), expected)
    assert all(0 <= row.forecast_qty < math.inf for row in forecast_df.collect())


def test_forecast_outperforms_naive_baseline(spark, sample_dir):
    eval_set = trends.demand_forecast(spark, sample_dir).toPandas().dropna()
    errors = (
        eval_set[["forecast_qty", "naive_qty"]]
        .sub(eval_set.actual_qty, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_qty <= 0.9 * errors.naive_qty


def test_estimates_cover_every_holdout_row(spark, data_dir):
    train, holdout = split_monthly_totals(data_dir)
    priced_totals = (
        train[train.amount > 0]
        .groupby("category")[["qty", "amount"]]
        .sum()
        .astype(float)
    )
    unit_prices = (priced_totals.amount / priced_totals.qty).to_dict()
    expected = [
        (
            *row[:5],
            row.amount if row.amount > 0 else None,
            row.qty * unit_prices.get(row.category, 0.0),
        )
        for row in holdout.itertuples(index=False)
    ]
    estimates_df = trends.estimate_pending_amounts(spark, data_dir)
    assert_rows(estimates_df.drop("est_amount"), expected)
    assert all(0 <= row.est_amount < math.inf for row in estimates_df.collect())


def test_estimates_outperform_category_unit_price_baseline(spark, sample_dir):
    eval_set = trends.estimate_pending_amounts(spark, sample_dir).toPandas().dropna()
    predictions = eval_set[["est_amount", "baseline_amount"]]
    actuals = eval_set.actual_amount.astype(float)
    errors = (
        predictions.sub(actuals, axis=0).abs() / predictions.add(actuals, axis=0)
    ).mean()
    assert errors.est_amount <= 0.7 * errors.baseline_amount


@pytest.mark.parametrize(
    "model, measure",
    [(forecasts.demand_forecast, "qty"), (forecasts.estimate_amounts, "amount")],
)
def test_predictions_are_independent_of_holdout_values_and_partitioning(
    spark, odd_dir, model, measure
):
    facts_df = inputs.coded_facts(spark, odd_dir)
    scale_factor = when(fact_month_index() >= 2025 * 12 + 10, 7).otherwise(1)
    perturbed_df = facts_df.withColumn(
        measure, col(measure) * scale_factor
    ).repartition(5)
    original_predictions, perturbed_predictions = (
        sorted(
            collect_rows(model(df, trends.TRAINING_CUTOFF).drop(f"actual_{measure}"))
        )
        for df in (facts_df, perturbed_df)
    )
    assert original_predictions == perturbed_predictions
