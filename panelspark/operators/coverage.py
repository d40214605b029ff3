"""Delivery completeness checks and reconciliation of source files against stored facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    last_day,
    lit,
    struct,
    when,
)

from panelspark.domain import HEADER_LINE, LOADED
from panelspark.functions.delimited import has_data_line
from panelspark.functions.numbers import percent
from panelspark.operators.extracts import DELIVERY_ORDER
from panelspark.operators.facts import is_margin, value_checksum
from panelspark.operators.loading import STANDARD_RULES, fact_rows


def compute_delivery_coverage(
    expected_files: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compute the share of expected files with data and their delay, per month and measure.

    Files counted as ``missing`` or ``emptied`` leave a month's totals understated. The delay is
    measured from the last day of the month to a file's first delivery.
    """
    has_data = has_data_line(col("csv_text")).alias("filled")
    file_stats = deliveries.groupBy("file_name").agg(
        count("*").alias("deliveries"),
        F.min("modified_at").alias("first_at"),
        F.max(struct(*DELIVERY_ORDER, has_data))["filled"].alias("filled"),
    )
    delay = datediff("first_at", last_day("period_start"))
    return (
        expected_files.join(file_stats, "file_name", "left")
        .groupBy("period_start", "measure_name")
        .agg(
            count("*").alias("expected"),
            count_if(isnull("filled")).alias("missing"),
            count_if(~col("filled")).alias("emptied"),
            count_if(col("deliveries") > 1).alias("redelivered"),
            percent(count_if("filled"), count("*")).alias("covered_pct"),
            avg(delay).alias("mean_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def reconcile(files: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare each file's expected row count and checksum with stored facts, excluding margins.

    ``finding`` is ``matches``, ``differs``, ``not_loaded``, or ``no_file`` for stored rows without
    a loadable file. This is a dry run that shows which files a reload would change.
    """
    reason = col("reason")
    source_stats = (
        fact_rows(files, STANDARD_RULES)
        .filter(
            reason.isNull() | ((col("line_no") == HEADER_LINE) & (reason == LOADED))
        )
        .groupBy("source_file")
        .agg(
            count_if(reason.isNull()).alias("file_rows"),
            value_checksum().alias("file_sum"),
        )
    )
    stored_stats = (
        facts.filter(isnotnull("source_file") & ~is_margin())
        .groupBy("source_file")
        .agg(count("*").alias("stored_rows"), value_checksum().alias("stored_sum"))
    )
    zero_filled = {
        name: coalesce(name, lit(0)) for name in ("stored_rows", "stored_sum")
    }
    finding = (
        when(isnull("file_rows"), "no_file")
        .when(expr("file_rows = stored_rows AND file_sum = stored_sum"), "matches")
        .when(col("stored_rows") == 0, "not_loaded")
        .otherwise("differs")
    )
    joined = source_stats.join(stored_stats, "source_file", "full").withColumns(
        zero_filled
    )
    return joined.withColumn("finding", finding)
