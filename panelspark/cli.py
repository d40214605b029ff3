"""Command-line interface with one subcommand per job and one for running predefined queries."""

import argparse
import ast
import inspect
import os
from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import FILE_PREFIX, FIRST_MONTH, LAST_MONTH
from panelspark.jobs import (
    analysis,
    extraction,
    inspection,
    loading,
    maintenance,
    panel,
    publishing,
    serving,
)
from panelspark.operators.loading import STANDARD_RULES, STRICT_RULES, VERBATIM_RULES
from panelspark.operators.views import VIEWS
from panelspark.plans import catalog
from panelspark.session import build_session
from panelspark.sources.database import Database
from panelspark.sources.facts import FactTable
from panelspark.sources.store import read_released
from panelspark.sources.tables import read_table

RULES = {"standard": STANDARD_RULES, "verbatim": VERBATIM_RULES, "strict": STRICT_RULES}
PASSWORD_ENV_VAR = "PANELSPARK_DB_PASSWORD"


def _parse_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    for parse in (ast.literal_eval, datetime.fromisoformat):
        with suppress(ValueError, SyntaxError):
            return name, parse(value)
    return name, value


ARGUMENTS = {
    "name": dict(
        choices=catalog.queries(), metavar="name", help="see the command 'list'"
    ),
    "data_dir": dict(help="folder of the input Parquet tables"),
    "folder": dict(help="folder of CSV extracts"),
    "table": dict(help="folder of the fact table"),
    "output": dict(help="folder to write to"),
    "sql": dict(
        help=f"one of {', '.join(VIEWS)}, or a statement on these and on 'facts'"
    ),
    "url": dict(help=f"JDBC URL; a password is taken from ${PASSWORD_ENV_VAR}"),
    "--set": dict(
        type=_parse_parameter,
        nargs="+",
        default=(),
        help="such as count=5 years=2024,2025",
    ),
    "--require-code": dict(
        action="store_true", help="leave out lines without a place code"
    ),
    "--save": dict(
        help="write the result as Parquet to this new folder instead of showing it"
    ),
    "--prefix": dict(default=FILE_PREFIX, help="how the names of extracts begin"),
    "--rules": dict(choices=RULES, default="standard", help="how files become facts"),
    "--since": dict(
        type=datetime.fromisoformat, help="only files modified after this UTC time"
    ),
    "--first-month": dict(type=_parse_month, default=FIRST_MONTH, metavar="YYYY-MM"),
    "--last-month": dict(type=_parse_month, default=LAST_MONTH, metavar="YYYY-MM"),
    "--years": dict(
        type=int, nargs=2, default=analysis.DEFAULTS.years, help="years to compare"
    ),
    "--series-years": dict(
        type=int, nargs="*", default=(), help="years of the monthly series"
    ),
    "--top-categories": dict(type=int, default=analysis.DEFAULTS.top_categories),
    "--top-entities": dict(type=int, default=analysis.DEFAULTS.top_entities),
    "--extremes": dict(type=int, default=analysis.DEFAULTS.extremes),
    "--user": dict(help="database user"),
    "--connections": dict(
        type=int, default=Database.connections, help="how many to use at once"
    ),
    "--into": dict(default="production", help="name of the relational table"),
}
_EXTRACT_OPTIONS = ["--first-month", "--last-month", "--prefix"]
_ANALYSIS_OPTIONS = [
    "--years",
    "--top-categories",
    "--top-entities",
    "--extremes",
    "--require-code",
]


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query."""
    return catalog.queries()[args.name](spark, args.data_dir, **dict(args.set))


def _read_extract_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> list[DataFrame]:
    return [
        read_table(spark, args.data_dir, name) for name in ("areas", "result_pages")
    ]


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the missing extracts from their result pages."""
    requests = extraction.extract_pages(
        *_read_extract_inputs(spark, args),
        args.folder,
        args.first_month,
        args.last_month,
        prefix=args.prefix,
    )
    return requests.groupBy("status").count()


def _run_inspect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List a folder's files, report which would be loaded, and preview their first lines."""
    report = inspection.inspect_folder(spark, args.folder)
    print(f"{report.csv_files} CSV files found")
    return report.files.orderBy("file_name")


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of extracts into the fact table."""
    table = FactTable(spark, args.table)
    report = loading.load_folder(args.folder, table, RULES[args.rules], args.since)
    report.skipped().show(args.rows, truncate=False)
    report.rejects.groupBy("reason").count().show(truncate=False)
    return report.audit().orderBy("grain", "label")


def _run_extract_and_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the missing extracts, then load the whole folder."""
    return loading.extract_and_load(
        *_read_extract_inputs(spark, args),
        args.folder,
        FactTable(spark, args.table),
        args.first_month,
        args.last_month,
        rules=RULES[args.rules],
        prefix=args.prefix,
    )


def _run_view(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a view of the fact table, or run SQL on its views."""
    return serving.query_views(FactTable(spark, args.table), args.sql)


def _run_panel(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the analysis panel from the fact table, and summarise included and excluded data."""
    municipalities = read_table(spark, args.data_dir, "municipalities")
    panel.build_panel(FactTable(spark, args.table).read(), municipalities, args.output)
    return read_released(spark, args.output, "balance")


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove marginal totals from the fact table and split unparsed labels into code and name."""
    return maintenance.repair_table(FactTable(spark, args.table))


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the fact table into a single batch."""
    table = FactTable(spark, args.table)
    table.compact()
    return table.read().groupBy().count()


def _run_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the fact table as nationwide extracts."""
    facts = FactTable(spark, args.table).read()
    lines = publishing.export_extracts(facts, args.output, args.prefix)
    return lines.groupBy("measure_name").count()


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the fact table to a relational database."""
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {key: value for key, value in credentials.items() if value}
    database = Database(args.url, properties, args.connections)
    return publishing.publish_facts(
        FactTable(spark, args.table).read(), database, args.into
    )


def _run_clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean a folder of extracts and write the totals and cells tables."""
    return analysis.clean_folder(spark, args.folder, args.output, args.prefix)


def _build_settings(args: argparse.Namespace, **kwargs) -> analysis.Settings:
    return analysis.Settings(
        *args.years,
        top_categories=args.top_categories,
        top_entities=args.top_entities,
        extremes=args.extremes,
        require_code=args.require_code,
        prefix=args.prefix,
        **kwargs,
    )


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the dashboard's tables from a folder of extracts."""
    settings = _build_settings(args, series_years=tuple(args.series_years))
    return analysis.dashboard_from_folder(spark, args.folder, args.output, settings)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the exploratory analysis on a folder of extracts."""
    return analysis.report_from_folder(
        spark, args.folder, args.output, _build_settings(args)
    )


COMMANDS = {
    "query": (_run_query, ["name", "data_dir", "--set"]),
    "extract": (_run_extract, ["data_dir", "folder", *_EXTRACT_OPTIONS]),
    "inspect": (_run_inspect, ["folder"]),
    "load": (_run_load, ["folder", "table", "--rules", "--since"]),
    "extract-and-load": (
        _run_extract_and_load,
        ["data_dir", "folder", "table", "--rules", *_EXTRACT_OPTIONS],
    ),
    "view": (_run_view, ["table", "sql"]),
    "panel": (_run_panel, ["table", "data_dir", "output"]),
    "repair": (_run_repair, ["table"]),
    "compact": (_run_compact, ["table"]),
    "export": (_run_export, ["table", "output", "--prefix"]),
    "publish": (_run_publish, ["table", "url", "--user", "--into", "--connections"]),
    "clean": (_run_clean, ["folder", "output", "--prefix"]),
    "dashboard": (
        _run_dashboard,
        ["folder", "output", "--prefix", "--series-years", *_ANALYSIS_OPTIONS],
    ),
    "report": (_run_report, ["folder", "output", "--prefix", *_ANALYSIS_OPTIONS]),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("panelspark")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in [*arguments, "--save"]:
            subparser.add_argument(argument, **ARGUMENTS[argument])
        subparser.add_argument(
            "--rows", type=int, default=40, help="how many rows to show"
        )
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
    elif args.save:
        args.run(build_session(), args).write.parquet(args.save)
    else:
        args.run(build_session(), args).show(args.rows, truncate=False)
