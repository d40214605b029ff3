"""Request status tracking over a stream of fetched pages and retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    collect_list,
    count,
    flatten,
    get,
    isnull,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from panelspark.domain import MAX_ATTEMPTS
from panelspark.operators.pages import with_payloads
from panelspark.operators.requests import (
    ATTEMPT_ORDER,
    REQUEST_KEYS,
    get_first_attempts,
)
from panelspark.operators.scaling import broadcast_if_small, repartition_if_small
from panelspark.sources.store import Table
from panelspark.streaming.sink import start_table_sink


def start_request_status(
    pages: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each request's status: ``saved``, ``failed`` or ``retrying``.

    Each row stores the total page count and, in ``attempts``, the outcomes of the earliest
    ``MAX_ATTEMPTS`` pages. That is enough to merge late pages in order and keeps row size bounded.
    """
    table = Table(pages.sparkSession, path, key=REQUEST_KEYS)

    def merge_batch(batch: DataFrame) -> DataFrame:
        page_counts = batch.groupBy(*REQUEST_KEYS).agg(count("*").alias("pages"))
        partials = _classify_attempts(batch).unionByName(
            page_counts, allowMissingColumns=True
        )
        if table.exists():
            stored_requests = table.read().join(
                broadcast_if_small(page_counts), REQUEST_KEYS, "left_semi"
            )
            partials = partials.unionByName(stored_requests.select(*partials.columns))
        first_attempts = F.slice(
            sort_array(flatten(collect_list("attempts"))), 1, MAX_ATTEMPTS
        )
        by_request = partials.groupBy(*REQUEST_KEYS)
        return _with_status(
            by_request.agg(
                F.sum("pages").alias("pages"), first_attempts.alias("attempts")
            )
        )

    return start_table_sink(pages, table, merge_batch, interval)


def _classify_attempts(pages: DataFrame) -> DataFrame:
    is_usable = isnull("reason").alias("usable")
    outcomes = with_payloads(repartition_if_small(pages)).select(
        *REQUEST_KEYS, *ATTEMPT_ORDER, is_usable
    )
    attempt = struct(*ATTEMPT_ORDER, "usable")
    return get_first_attempts(outcomes).select(
        *REQUEST_KEYS, array(attempt).alias("attempts")
    )


def _with_status(requests: DataFrame) -> DataFrame:
    saved_attempt = nullif(array_position("attempts.usable", True), lit(0)).cast("int")
    status = (
        when(saved_attempt.isNotNull(), "saved")
        .when(size("attempts") == MAX_ATTEMPTS, "failed")
        .otherwise("retrying")
    )
    return requests.withColumns(
        {
            "status": status,
            "saved_page_id": get("attempts.page_id", saved_attempt - 1),
            "saved_attempt": saved_attempt,
        }
    )
