"""Command-line interface: ``python -m tapeloom --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from tapeloom.console import InvalidQueryError, MissingColumnError
from tapeloom.desk import ChartRequest, QueryService
from tapeloom.functions.feeds import FEEDS, YEARS
from tapeloom.loading.archive import COMPANY_RULES, load_archive
from tapeloom.loading.cleaning import clean_warehouse
from tapeloom.loading.facts import summarize_stored_days
from tapeloom.plans.catalog import jobs
from tapeloom.session import build_session
from tapeloom.sources.csv_files import write_csv
from tapeloom.sources.database import JdbcDatabase
from tapeloom.sources.folders import load_folder_archive
from tapeloom.sources.frame_snapshots import make_frame_decoder
from tapeloom.sources.json_snapshots import decode_json
from tapeloom.sources.manifest import FileSelection
from tapeloom.storage.scratch import materialize, scratch_scope
from tapeloom.storage.warehouse import Warehouse

_CHART_STYLES = {
    "candles": QueryService.candles,
    "volumes": QueryService.volumes,
    "lines": QueryService.lines,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then print or save its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    # This logger would report each error in user SQL a second time, with the full JVM stack trace.
    PySparkLogger.getLogger("SQLQueryContextLogger").disabled = True
    spark = build_session(options.master)
    try:
        with scratch_scope(spark):
            _write_result(options.action(spark, options), options)
    except (
        AnalysisException,
        FileNotFoundError,
        InvalidQueryError,
        PermissionError,
        MissingColumnError,
    ) as error:
        raise SystemExit(f"tapeloom: {error}") from error


def _write_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    elif options.csv:
        write_csv(result_df, options.csv)
    elif options.jdbc:
        url, table = options.jdbc
        JdbcDatabase(result_df.sparkSession, url).append(materialize(result_df), table)
    else:
        result_df.show(options.show, truncate=False)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    decoder = (
        decode_json
        if options.format == "json"
        else make_frame_decoder(trusted=options.trust_pickles)
    )
    selection = FileSelection(options.years, options.feeds, options.lenient_times)
    archive = load_folder_archive(spark, options.archive, decoder, selection)
    warehouse = Warehouse(spark, options.warehouse)
    days = load_archive(
        archive,
        warehouse,
        company_rule=options.company_rule,
        retry_skipped=options.retry_skipped,
    )
    return summarize_stored_days(warehouse, days).orderBy("day")


def _clean_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return clean_warehouse(spark, options.warehouse)


def _companies(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _create_query_service(spark, options).company_names()


def _chart_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.sql:
        return (
            _create_query_service(spark, options)
            .chart_over(options.style, options.sql)
            .orderBy("position")
        )
    request = ChartRequest(options.company, options.markets, options.start, options.end)
    return _CHART_STYLES[options.style](_create_query_service(spark, options), request)


def _search_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.getmax > 1:
        return _create_query_service(spark, options).search(
            options.term, options.getmax
        )
    return _create_query_service(spark, options).resolve(options.term, options.strict)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _create_query_service(spark, options).sql(
        options.query, options.argument or None
    )


def _run_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = jobs()[options.job]
    optional_kwargs = {
        "output_dir": options.output_dir,
        "trusted": options.trust_pickles,
    }
    job_kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    return job(spark, options.data_dir, **job_kwargs)


def _create_query_service(
    spark: SparkSession, options: argparse.Namespace
) -> QueryService:
    return QueryService(Warehouse.existing(spark, options.warehouse))


def _add_command(
    commands: Any, name: str, action: Callable, summary: str, *folders: str
) -> Callable:
    """Register a subcommand with the common options and return its ``add_argument`` method."""
    subparser = commands.add_parser(name, help=summary, description=summary)
    subparser.set_defaults(action=action)
    for folder in folders:
        subparser.add_argument(folder, help=f"the {folder}'s folder")
    subparser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    add_output_arg = subparser.add_mutually_exclusive_group().add_argument
    add_output_arg(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="print the first rows (default: 20)",
    )
    add_output_arg("--save", metavar="FOLDER", help="write the whole result as Parquet")
    add_output_arg(
        "--csv", metavar="FOLDER", help="write the whole result as headerless CSV"
    )
    add_output_arg(
        "--jdbc",
        nargs=2,
        metavar=("URL", "TABLE"),
        help="append the whole result to a database table",
    )
    return subparser.add_argument


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapeloom", description="Load, audit and analyse stock quotes."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    add_command = partial(_add_command, commands)

    add_arg = add_command(
        "load",
        _load,
        "load an archive's new files into a warehouse",
        "archive",
        "warehouse",
    )
    add_arg(
        "--format",
        choices=("json", "pickle"),
        default="json",
        help="the format of the snapshots",
    )
    add_arg(
        "--trust-pickles",
        action="store_true",
        help="allow unpickling, which can run code",
    )
    add_arg(
        "--years", type=int, nargs="+", default=YEARS, help="the year folders to read"
    )
    add_arg(
        "--feeds",
        nargs="+",
        default=FEEDS,
        help="the feeds, from the lowest precedence to the highest",
    )
    add_arg(
        "--company-rule",
        choices=COMPANY_RULES,
        default="latest",
        help="how companies are found and named",
    )
    add_arg(
        "--lenient-times",
        action="store_true",
        help="accept any common time layout in file names",
    )
    add_arg(
        "--retry-skipped",
        action="store_true",
        help="read empty and unreadable files again",
    )

    add_command(
        "clean",
        _clean_command,
        "audit and clean the quotes that loads have landed",
        "warehouse",
    )
    add_command("companies", _companies, "list the company names", "warehouse")

    add_arg = add_command(
        "chart", _chart_command, "give the data of a chart", "warehouse"
    )
    add_arg("company", nargs="*", help="exact company names")
    add_arg(
        "--sql",
        metavar="QUERY",
        help="chart this query's result instead of named companies",
    )
    add_arg(
        "--style",
        choices=_CHART_STYLES,
        default="candles",
        help="what to chart (default: candles)",
    )
    add_arg(
        "--markets",
        nargs="+",
        default=(),
        metavar="ALIAS",
        help="only the listings of these markets",
    )
    add_arg(
        "--start", type=date.fromisoformat, help="the first day, together with --end"
    )
    add_arg(
        "--end", type=date.fromisoformat, help="the last day, together with --start"
    )

    add_arg = add_command(
        "search", _search_command, "find company ids by symbol", "warehouse"
    )
    add_arg("term", nargs="+", help="symbols or pieces of them")
    add_arg("--strict", action="store_true", help="match whole symbols only")
    add_arg(
        "--getmax",
        type=int,
        default=1,
        metavar="N",
        help="list all matches if there are fewer than N",
    )

    add_arg = add_command("sql", _sql, "run a read-only query", "warehouse")
    add_arg("query", help="Spark SQL")
    add_arg("argument", nargs="*", help="values for the query's ? markers")

    add_arg = add_command(
        "run",
        _run_command,
        "run a ready-made job over a warehouse or a folder of Parquet tables",
    )
    add_arg(
        "job", choices=jobs(), metavar="job", help="a name that the jobs command lists"
    )
    add_arg("data_dir", help="the warehouse, or the folder of the input tables")
    add_arg("--output-dir", help="where to keep the tables that the job stores")
    add_arg(
        "--trust-pickles",
        action="store_true",
        help="allow unpickling, which can run code",
    )

    commands.add_parser("jobs", help="list the ready-made jobs")
    return parser
