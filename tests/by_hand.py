"""Helpers that build small inputs for tests with hand-computed expected results."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import QUANTITY
from panelspark.plans import catalog
from tests.odd_tables import write_table

NOON = datetime(2024, 3, 1, 12)


def make_fact(
    code, period, qty=None, amount=None, category="A", name="N", file="f"
) -> tuple:
    """Build a fact row, without ``fact_id``, for a period given as ``yyyyMM``."""
    year, month = divmod(period, 100)
    measures = qty, None if amount is None else Decimal(amount)
    return (
        f"{month:02d}/{year}",
        year,
        month,
        name,
        code,
        category,
        *measures,
        "AMB",
        NOON,
        file,
    )


def make_staged_line(
    label, period="01/2024", total="0", cells=(), measure=QUANTITY
) -> tuple:
    """Build a staged line for the ``wide_rows`` table."""
    return "f", 1, period, measure, label, cells and list(cells), total, NOON


def delivery(name, text, day=1) -> tuple:
    """Build a delivery row, without ``file_id``, for the given day of March 2024."""
    return name, NOON.replace(day=day), text


def answer(
    spark: SparkSession, folder: Path, query: str, **tables: list[tuple]
) -> DataFrame:
    """Write the given tables and run the named query. Facts and deliveries get IDs from 1."""
    for name, rows in tables.items():
        if name in ("production", "extract_files"):
            rows = [(row_id, *row) for row_id, row in enumerate(rows, 1)]
        write_table(folder / f"{name}.parquet", name, rows)
    return catalog.queries()[query](spark, str(folder))
