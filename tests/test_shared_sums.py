"""Tests that views built on shared subtotals return the same rows without rescanning the facts."""

import re

import pytest

from panelspark.jobs.loading import load_folder
from panelspark.jobs.serving import query_views
from panelspark.operators.views import VIEWS, materialize_subtotals
from panelspark.plans.views import load_and_serve_views
from tests.compare import assert_rows, physical_plan, recorded_plans, collect_rows


def test_facts_are_scanned_once_per_view_and_load(spark, odd_dir):
    with recorded_plans() as plans:
        result = load_and_serve_views(spark, odd_dir)
    assert "ReadSchema" not in physical_plan(result)
    scans = [
        plan
        for plan in plans
        if re.search("ReadSchema: .*(category|entity_name)", plan)
    ]
    assert len(scans) == 2 * len(VIEWS)


@pytest.mark.parametrize("rows", [6000, 0])
def test_subtotals_match_direct_aggregation_with_nulls_duplicates_and_zeros(
    spark, rows
):
    facts = spark.range(rows).selectExpr(
        "IF(id % 4 = 0, NULL, string(id % 3)) AS period_label",
        "IF(id % 11 = 0, NULL, 2024) AS ref_year",
        "int(id % 2 + 12) AS ref_month",
        "string(nullif(id % 151, 0)) AS category",
        "repeat(' ', nullif(pmod(hash(id), 30), 5)) AS entity_name",
        "string(nullif(pmod(hash(id, 1), 40), 0)) AS entity_code",
        "nullif(id % 7 - 3, 2) AS qty",
        "CAST(nullif(id % 5, 1) / 4 AS decimal(18,2)) AS amount",
    )
    facts = facts.union(facts.filter("ref_month = 12"))
    subtotals = materialize_subtotals(facts)
    for build_view in VIEWS.values():
        actual = build_view(facts, subtotals)
        expected = build_view(facts)
        assert actual.dtypes == expected.dtypes
        assert_rows(actual, collect_rows(expected))
