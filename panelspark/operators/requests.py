"""Extract requests, one per area, month and measure, and the outcomes of their fetch attempts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, isnotnull, lit, when, year

from panelspark.domain import (
    FILE_PREFIX,
    FIRST_MONTH,
    LAST_MONTH,
    MAX_ATTEMPTS,
    MEASURES,
)
from panelspark.functions.file_names import build_extract_file_name, escape_file_name
from panelspark.functions.periods import (
    archive_key,
    month_calendar,
    period_label,
    request_label,
)
from panelspark.operators.pages import with_payloads
from panelspark.operators.scaling import join_and_repartition, top_per_group

REQUEST_KEYS = ["area_code", "period_start", "measure_name"]
ATTEMPT_ORDER = ["fetched_at", "page_id"]


def build_request_grid(
    areas: DataFrame,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
    prefix: str = FILE_PREFIX,
) -> DataFrame:
    """Build every request in a month range, with its file name and the labels needed to fetch it."""
    grid = (
        areas.select("area_code")
        .withColumn("period_start", explode(month_calendar(first_month, last_month)))
        .withColumn("measure_name", explode(lit(list(MEASURES))))
    )
    area, month, measure = (col(name) for name in REQUEST_KEYS)
    return grid.select(
        build_extract_file_name(
            measure, area, year(month), F.month(month), prefix
        ).alias("file_name"),
        area,
        measure,
        month,
        period_label(month).alias("period_label"),
        archive_key(month).alias("archive_key"),
        request_label(month, measure).alias("request_label"),
    )


def with_file_presence(grid: DataFrame, files: DataFrame) -> DataFrame:
    """Add a ``present`` flag, true if the request's file exists in ``files``, even if it is empty."""
    escaped_name = escape_file_name(col("file_name"))
    existing_names = files.select(escaped_name.alias("held")).distinct()
    joined = grid.join(existing_names, escaped_name == col("held"), "left")
    return joined.withColumn("present", isnotnull("held")).drop("held")


def get_pending_requests(grid: DataFrame, files: DataFrame) -> DataFrame:
    """Return the requests that still have to be fetched."""
    return with_file_presence(grid, files).filter(~col("present")).drop("present")


def get_first_attempts(pages: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return the first ``max_attempts`` pages fetched per request, numbered in ``attempt``."""
    return top_per_group(pages, REQUEST_KEYS, ATTEMPT_ORDER, max_attempts, "attempt")


def get_final_attempts(attempts: DataFrame) -> DataFrame:
    """Return each request's first successful attempt (null ``reason``), or its last if all failed."""
    successful_first = when(col("reason").isNull(), col("attempt")).asc_nulls_last()
    return top_per_group(
        attempts, REQUEST_KEYS, [successful_first, desc("attempt")], 1
    ).drop("rank_no")


def parse_attempted_pages(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the attempts for ``requests``, each with its request's ``file_name`` and its payload.

    Attempts are selected without the HTML column, so no other page is parsed and no HTML is
    shuffled twice.
    """
    # A semi join would be pushed below the window and shuffle all pages of a hot key to one task.
    attempts = get_first_attempts(pages.drop("html")).join(requests, REQUEST_KEYS)
    attempt_lookup = attempts.select("page_id", "attempt", "file_name")
    return with_payloads(join_and_repartition(pages, attempt_lookup, "page_id"))


def get_failed_requests(pages: DataFrame) -> DataFrame:
    """Return the requests with no successful attempt, along with the last failure reason.

    Pages are validated map-side, so only the validation results are shuffled.
    """
    validated = with_payloads(pages).select(
        *REQUEST_KEYS, *ATTEMPT_ORDER, "reason", "excerpt"
    )
    failed = get_final_attempts(get_first_attempts(validated)).filter(
        isnotnull("reason")
    )
    attempt_count = col("attempt").alias("attempts")
    return failed.select(*REQUEST_KEYS, attempt_count, "page_id", "reason", "excerpt")
