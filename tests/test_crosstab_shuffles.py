"""Test that an export shuffles each value once, as a number, and pre-aggregates skewed entities."""

import re
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id
from panelspark.operators import crosstab
from tests.compare import physical_plan, collect_rows

FACT_SCHEMA = (
    "ref_year int, ref_month int, entity_code string, entity_name string, category string,"
    " qty bigint, amount decimal(18,2)"
)
MAX_AMOUNT = Decimal("9999999999999999.99")
FACTS = [
    (2024, 1, "1", "Old", "A", 600, None),
    (2024, 1, "1", "Old", "A", 600, None),
    (2024, 1, "1", None, "A", None, Decimal("0.50")),
    (2024, 1, "1", 'Z "new"', "B", None, None),
    (2024, 1, "2", None, "A", 0, None),
    (2024, 1, "3", "X", "C", 5, MAX_AMOUNT),
    (2024, 1, "3", "Y", "C", -5, MAX_AMOUNT),
    (2024, 1, "", "", "C", -1, None),
    (2024, 1, None, "No code", "D", 9, None),
    (2024, 1, "4", "No category", None, 9, None),
    (2024, None, "5", "No month", "A", 9, None),
    (None, 1, "6", "No year", "A", 9, None),
]


def test_entity_cells_are_shuffled_once(spark):
    lines_df = crosstab.build_crosstab_lines(
        spark.createDataFrame(FACTS[:8], FACT_SCHEMA)
    )
    plan = physical_plan(lines_df)
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    entity_shuffles = [columns for columns in shuffles if "entity_code#" in columns]
    assert len(entity_shuffles) == 1 and "buf#" not in entity_shuffles[0]
    assert "SortAggregate" not in plan


def test_repartition_scales_with_row_count_and_handles_skew(spark, monkeypatch):
    monkeypatch.setattr(crosstab, "TASK_ROWS", 100)
    skewed_df = spark.range(5000).selectExpr(
        "2024 AS ref_year",
        "1 AS ref_month",
        "string(IF(id % 5 = 0, 0, id)) AS entity_code",
        "string(NULL) AS entity_name",
        "3 AS width",
        "id % 3 + 1 AS col_no",
        "1L AS qty",
        "CAST(NULL AS decimal(18,2)) AS amount",
    )
    row_counts_df = skewed_df.groupBy("ref_year", "ref_month", "entity_code").agg(
        count("*").alias("figures")
    )
    by_partition = crosstab._repartition_by_entity(skewed_df, row_counts_df).groupBy(
        spark_partition_id()
    )
    _, partition_sizes, qty_totals = zip(
        *collect_rows(by_partition.agg(count("*"), F.sum("qty")))
    )
    assert (
        len(partition_sizes) >= 50
        and max(partition_sizes) <= 100
        and sum(qty_totals) == 5000
    )
