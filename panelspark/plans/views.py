"""Predefined views over the fact table. Each is also registered by name for SQL queries."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelspark.jobs.loading import load_files
from panelspark.jobs.serving import register_views
from panelspark.operators import extracts, views
from panelspark.operators.loading import VERBATIM_RULES
from panelspark.plans import inputs
from panelspark.plans.loading import LAST_REFRESH
from panelspark.sources.facts import FactTable
from panelspark.sources.tables import read_table
from panelspark.sources.workspace import resolve_output_folder

_SERVED_COLUMNS = (
    "load_no view_name period_label ref_year ref_month category entity_name entity_code entities"
    " periods qty amount avg_qty avg_amount qty_rank"
).split()


def view_period_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``period_category_summary``: entity counts, sums and means per period and category.

    Entities are counted by name, including inactive ones. Means exclude no-activity cells.
    """
    return views.register_view(
        inputs.stored_facts(spark, data_dir), "period_category_summary"
    )


def view_entity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``entity_ranking``: entities ranked by total quantity in descending order.

    Only rows with a positive quantity are included, so ``amount``, which is loaded as separate
    rows, is mostly null. Ties share a rank.
    """
    return views.register_view(inputs.stored_facts(spark, data_dir), "entity_ranking")


def view_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``monthly_series``: entity count, quantity and amount per period."""
    return views.register_view(inputs.stored_facts(spark, data_dir), "monthly_series")


def load_and_serve_views(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    earlier_loads: Sequence[datetime] = (LAST_REFRESH,),
) -> DataFrame:
    """Load historical and current folder snapshots verbatim, and query the views after each load.

    The views are registered once and reflect each new load. Rows are tagged with ``load_no`` and
    ``view_name``; columns missing from a view are null.
    """
    deliveries = read_table(spark, data_dir, "extract_files")
    cutoffs = (
        lit(load_time.isoformat()).cast("timestamp_ntz") for load_time in earlier_loads
    )
    snapshots = [
        *(deliveries.filter(col("modified_at") < cutoff) for cutoff in cutoffs),
        deliveries,
    ]
    table = FactTable(spark, resolve_output_folder(spark, output))
    view_dfs = []
    register_views(table, summed=True)
    for load_no, snapshot in enumerate(snapshots, 1):
        load_files(
            extracts.split_large_files(extracts.drop_superseded_deliveries(snapshot)),
            table,
            VERBATIM_RULES,
        )
        for name in views.VIEWS:
            lineage_columns = {
                "load_no": lit(load_no),
                "view_name": lit(f"view_{name}"),
            }
            view_dfs.append(spark.table(name).withColumns(lineage_columns))
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), view_dfs
    )
    return combined_df.select(_SERVED_COLUMNS)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows overall, per period and per source file.

    ``grain`` is the aggregation level, and ``label`` identifies the period or file.
    """
    return views.load_audit(inputs.stored_facts(spark, data_dir))
