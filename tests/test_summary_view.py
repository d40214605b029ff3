"""Tests that the period/category summary has exact distinct counts without shuffling every cell."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from panelspark.operators.views import period_category_summary
from tests.compare import assert_rows, physical_plan, collect_rows

GROUP_KEYS = ["period_label", "ref_year", "ref_month", "category"]


def test_counts_distinct_names_exactly_without_shuffling_name_category_pairs(spark):
    facts = spark.range(6000).selectExpr(
        "IF(id % 2 = 0, '01/2024', NULL) AS period_label",
        "2024 AS ref_year",
        "1 AS ref_month",
        "string(nullif(id % 151, 0)) AS category",
        "IF(id % 151 = 7, NULL, repeat(' ', nullif(pmod(hash(id), 30), 5))) AS entity_name",
        "id AS qty",
        "CAST(NULL AS decimal(18,2)) AS amount",
    )
    summary = period_category_summary(facts)
    expected = facts.groupBy(GROUP_KEYS).agg(
        count_distinct("entity_name"), F.sum("qty")
    )
    assert_rows(summary.select(*GROUP_KEYS, "entities", "qty"), collect_rows(expected))
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", physical_plan(summary)
    )
    name_shuffles = [columns for columns in shuffle_inputs if "entity_name#" in columns]
    assert name_shuffles and not any(
        "category#" in columns for columns in name_shuffles
    )
