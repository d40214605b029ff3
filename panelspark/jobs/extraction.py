"""Extraction job that converts saved result pages into a folder of CSV extracts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from panelspark.domain import FILE_PREFIX, FIRST_MONTH, LAST_MONTH
from panelspark.functions.periods import request_label
from panelspark.operators import requests
from panelspark.operators.pages import prefix_payload_lines
from panelspark.operators.requests import REQUEST_KEYS
from panelspark.operators.scaling import broadcast_if_small, materialize_wide_rows
from panelspark.sources.folder import list_folder, write_files
from panelspark.sources.store import new_release
from panelspark.sources.workspace import materialize, run_concurrently

FAILURES_DIR = "_failures"


def extract_pages(
    areas: DataFrame,
    pages: DataFrame,
    folder: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
    *,
    delivered: DataFrame | None = None,
    prefix: str = FILE_PREFIX,
) -> DataFrame:
    """Write an extract for every area, month and measure that is missing from ``folder``.

    A request is ``skipped`` if its file exists or is listed in ``delivered``, ``saved`` from the
    first valid page among its attempts, or otherwise ``failed``. Failures are published as JSON
    under ``{folder}/_failures`` and do not stop the other requests. Each file is written
    atomically, so an interrupted run resumes where it left off.

    Returns one row per request: ``file_name``, ``status``, the number of ``attempts`` and, if it
    was saved, its ``stamped_lines`` and ``csv_text``.
    """
    existing = list_folder(areas.sparkSession, folder).select("file_name")
    if delivered is not None:
        existing = existing.unionByName(delivered.select("file_name"))
    grid = requests.build_request_grid(areas, first_month, last_month, prefix)
    grid = materialize(
        requests.with_file_presence(grid.select("file_name", *REQUEST_KEYS), existing)
    )
    pending = grid.filter(~col("present"))

    is_valid = isnull("reason")
    csv_text = prefix_payload_lines(
        col("payload"), col("period_start"), col("measure_name")
    )
    output_cols = {
        "stamped_lines": col("line_count") - 1,
        "csv_text": when(is_valid, csv_text),
    }
    attempts = requests.parse_attempted_pages(pages, pending).withColumns(output_cols)
    attempts = materialize_wide_rows(attempts.drop("payload"))

    # Compare attempts on metadata only, to avoid shuffling the CSV text before it is written.
    attempt_metadata = attempts.select(
        *REQUEST_KEYS, "page_id", "attempt", "reason", "excerpt"
    )
    final_attempts = materialize(requests.get_final_attempts(attempt_metadata))
    selected_ids = broadcast_if_small(final_attempts.filter(is_valid).select("page_id"))
    saved = attempts.join(selected_ids, "page_id", "left_semi").withColumnRenamed(
        "attempt", "attempts"
    )
    failed = (
        pending.join(
            final_attempts.withColumnRenamed("attempt", "attempts"),
            REQUEST_KEYS,
            "left",
        )
        .filter(isnull("attempts") | ~is_valid)
        .fillna({"attempts": 0, "reason": "no_page"})
    )
    failures_path = f"{folder}/{FAILURES_DIR}"
    steps = [
        lambda: write_files(saved, folder),
        lambda: record_failures(failed, failures_path),
    ]
    run_concurrently(areas.sparkSession, steps)

    skipped = grid.filter("present").withColumn("attempts", lit(0))
    results = saved.withColumn("status", lit("saved"))
    for status, df in (("failed", failed), ("skipped", skipped)):
        df = df.withColumn("status", lit(status))
        results = results.unionByName(df, allowMissingColumns=True)
    return results.select(
        "file_name", "status", "attempts", "stamped_lines", "csv_text"
    )


def record_failures(failures: DataFrame, root: str) -> None:
    """Publish failed requests under ``root`` as JSON Lines, each with a human-readable label."""
    label = request_label(col("period_start"), col("measure_name")).alias(
        "request_label"
    )
    records = failures.select("area_code", label, "attempts", "reason", "excerpt")
    with new_release(failures.sparkSession, root) as folder:
        records.write.json(folder)
