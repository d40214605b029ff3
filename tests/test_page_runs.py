"""Tests that large page batches yield small Arrow output batches. The pages are synthetic."""

import pyarrow as pa
from pyspark.sql.functions import length

from panelspark.functions import markup
from panelspark.operators.pages import with_payloads
from tests.compare import assert_rows


def test_parser_output_batch_size_is_bounded():
    input_batch = pa.array([f"<pre>{'a;' * 10_000}</pre>"] * 1000)
    batches = list(markup._parse_page_batches(iter([input_batch])))
    assert (
        sum(map(len, batches)) == 1000
        and max(batch.nbytes for batch in batches) < 2 << 20
    )


def test_payloads_stay_complete_and_aligned_with_pages_across_batches(spark):
    html_expr = (
        "IF(id % 7 = 0, NULL, concat('<pre>', repeat('a;', int(id) * 10000))) AS html"
    )
    actual = with_payloads(spark.range(40, numPartitions=1).selectExpr("id", html_expr))
    expected = [
        (page_id, page_id * 20_000 if page_id % 7 else None) for page_id in range(40)
    ]
    assert_rows(actual.select("id", length("payload")), expected)
