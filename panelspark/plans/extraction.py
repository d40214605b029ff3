"""Query plans that convert saved result pages to CSV extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import FIRST_MONTH, LAST_MONTH
from panelspark.jobs.extraction import extract_pages, record_failures
from panelspark.operators import pages, requests
from panelspark.plans import inputs
from panelspark.sources.tables import read_table
from panelspark.sources.workspace import materialize, resolve_output_folder


def pending_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracts not yet delivered, with the labels needed to request them.

    One file is expected per area, month and measure. A file that was delivered empty is not
    requested again.
    """
    request_grid = requests.build_request_grid(read_table(spark, data_dir, "areas"))
    return requests.get_pending_requests(
        request_grid, read_table(spark, data_dir, "extract_files")
    )


def page_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delimited text of each saved page, or the reason the page is unusable.

    ``method`` identifies the source element: the first ``pre``, the ``body`` or the largest
    ``table``. ``reason`` is ``no_content`` for an error page and ``no_data`` for a header-only one.
    """
    payloads_df = pages.with_payloads(inputs.pages(spark, data_dir))
    return payloads_df.select("page_id", "method", "payload", "line_count", "reason")


def page_largest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rows of each page's largest HTML table, as cells and as delimited lines."""
    return pages.extract_largest_table_rows(inputs.pages(spark, data_dir))


def extract_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the requests that produced no usable page, and write them as JSON for follow-up.

    Only a request's first three pages are considered. Each row describes the last of these, with an
    ``excerpt`` of its text if it was an error page.
    """
    failures = materialize(requests.get_failed_requests(inputs.pages(spark, data_dir)))
    record_failures(failures, resolve_output_folder(spark, output))
    return failures


def extract_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Save the missing extracts from their result pages, and return the status of each request.

    A request is ``skipped`` if its file was delivered or exists in ``output``, otherwise ``saved``
    or ``failed``. Failures are written as JSON under ``{output}/_failures``.
    """
    return extract_pages(
        read_table(spark, data_dir, "areas"),
        read_table(spark, data_dir, "result_pages"),
        resolve_output_folder(spark, output),
        first_month,
        last_month,
        delivered=read_table(spark, data_dir, "extract_files"),
    )
