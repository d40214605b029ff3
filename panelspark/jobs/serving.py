"""SQL views over a fact table, refreshed after each load or repair in the same session."""

from pyspark.sql import DataFrame

from panelspark.operators.views import VIEWS, register_view, materialize_subtotals
from panelspark.sources.facts import FactTable
from panelspark.sources.paths import resolve_folder_uri

_SERVED_TABLE_CONF = "spark.panelspark.servedTable"
_SERVED_SUMMED_CONF = "spark.panelspark.servedSummed"


def register_views(table: FactTable, *, summed: bool = False) -> None:
    """Register the table as the temp view ``facts``, along with all predefined views.

    By default, each query rescans the facts. With ``summed``, the views read subtotals that are
    materialized now and after each load, which is cheaper when several views are queried.
    """
    facts_df = table.read()
    subtotals = materialize_subtotals(facts_df) if summed and table.exists() else None
    facts_df.createOrReplaceTempView("facts")
    for name in VIEWS:
        register_view(facts_df, name, subtotals)
    table.spark.conf.set(
        _SERVED_TABLE_CONF, resolve_folder_uri(table.spark, table.path)
    )
    table.spark.conf.set(_SERVED_SUMMED_CONF, summed)


def refresh_views(table: FactTable) -> None:
    """Re-register the session's views if they are backed by this table."""
    if table.spark.conf.get(_SERVED_TABLE_CONF, None) == resolve_folder_uri(
        table.spark, table.path
    ):
        register_views(
            table, summed=table.spark.conf.get(_SERVED_SUMMED_CONF) == "true"
        )


def query_views(table: FactTable, sql: str) -> DataFrame:
    """Query the latest table state, including other sessions' writes, by view name or SQL."""
    if not table.exists():
        raise FileNotFoundError(f"there is no fact table at {table.path}")
    register_views(table)
    return table.spark.table(sql) if sql in VIEWS else table.spark.sql(sql)
