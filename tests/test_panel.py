"""Tests for the analysis panel against hand-computed results."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from panelspark.jobs.panel import build_panel
from panelspark.sources.store import get_latest_release_path, read_released
from panelspark.sources.tables import SCHEMAS
from tests.compare import assert_rows

FIRST = datetime(2024, 3, 1)
SECOND = datetime(2024, 4, 1)
REGISTER = [
    ("100001", "São Vale", "a1"),
    ("100002", "Rio", None),
    ("100003", "Rio", None),
]
# Columns: month, entity name, entity code, category, quantity, amount, load time, source file.
FACTS = [
    (1, "Vale", "100001", "A", 5, None, FIRST, "f"),
    (1, "Vale", "100001", "A", 5, None, FIRST, "f"),
    (1, "Vale", "100001", "A", 5, None, SECOND, "f"),
    (1, "Vale", "100001", "A", 5, None, None, "f"),
    (1, "Vale", "100001", "A", None, Decimal("1.50"), SECOND, "g"),
    (1, " SAO VALO", None, "A", -2, None, FIRST, None),
    (1, "900009 Unlisted", None, "A", None, None, FIRST, "f"),
    (1, "Rio", None, "A", 7, None, FIRST, "f"),
    (1, "Rio", None, "A", 7, None, SECOND, "f"),
    (13, "TOTAL", None, "A", 11, None, FIRST, "h"),
    (13, "Vale", "100001", "A", 13, None, FIRST, "h"),
]


@pytest.fixture
def facts(spark):
    rows = [
        (fact_id, "", 2024, *fact[:6], "AMB", *fact[6:])
        for fact_id, fact in enumerate(FACTS)
    ]
    return spark.createDataFrame(rows, SCHEMAS["production"])


def test_routes_every_fact_to_panel_or_quarantine_and_rerun_replaces_both(
    spark, facts, tmp_path
):
    lookup_df = spark.createDataFrame(REGISTER, SCHEMAS["municipalities"])
    build_panel(facts.withColumn("qty", facts.qty * 2), lookup_df, tmp_path)
    assert_rows(
        build_panel(facts, lookup_df, tmp_path),
        [
            (2024, 1, "100001", "A", "São Vale", "a1", 13, Decimal("1.50"), 5, 1),
            (2024, 1, "900009", "A", None, None, None, None, 1, 1),
        ],
    )
    assert_rows(
        read_released(spark, tmp_path, "quarantine").select("fact_id", "reason"),
        [
            (2, "surplus"),
            (7, "no_code"),
            (8, "surplus"),
            (9, "margin"),
            (10, "bad_month"),
        ],
    )
    assert_rows(
        read_released(spark, tmp_path, "balance").select("reason", "fact_rows", "qty"),
        [
            ("kept", 6, 13),
            ("surplus", 2, 12),
            ("no_code", 1, 7),
            ("margin", 1, 11),
            ("bad_month", 1, 13),
        ],
    )
    assert Path(
        get_latest_release_path(spark, tmp_path), "panel/ref_year=2024/ref_month=1"
    ).is_dir()


def test_panel_is_not_released_when_reconciliation_fails(spark, facts, tmp_path):
    lookup_with_duplicate_key = spark.createDataFrame(
        [*REGISTER, ("100001", "Again", None)], SCHEMAS["municipalities"]
    )
    with pytest.raises(RuntimeError, match="panel and quarantine hold"):
        build_panel(facts, lookup_with_duplicate_key, tmp_path)
    with pytest.raises(FileNotFoundError):
        get_latest_release_path(spark, tmp_path)
