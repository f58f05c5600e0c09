"""The command line: ``python -m shelfrank COMMAND``, or this package's ``__main__.py`` under ``spark-submit``."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from shelfrank.catalog import all_queries
from shelfrank.models import MODELS, get_model_by_name
from shelfrank.plans.daily import separate_tasks
from shelfrank.plans.daily.run import INPUT_TABLES, DailyRun, read_inputs
from shelfrank.plans.maintenance.running_totals import RunningTotals
from shelfrank.plans.serving.service import ReadService
from shelfrank.plans.uploads.inbox import read_upload_folder
from shelfrank.plans.uploads.ingest import LogWarehouse
from shelfrank.schemas import TABLE_SCHEMAS
from shelfrank.session import build_session, build_local_session
from shelfrank.settings import LIST_LENGTH
from shelfrank.sources.arrival_log import FILE_BYTES, ArrivalLog
from shelfrank.sources.database import Database
from shelfrank.sources.store import RankingStore
from shelfrank.sources.tables import read_table
from shelfrank.sources.versioned_table import VersionedTable
from shelfrank.sources.workspace import temporary_scratch
from shelfrank.streaming.click_bursts import ClickBursts
from shelfrank.streaming.daily_close import DailyClose
from shelfrank.streaming.filtering import FilteredAds
from shelfrank.streaming.rankings import LatestRankings, LiveTopCtr, LiveTopProducts
from shelfrank.streaming.request_load import RequestLoad

ACTIVE_ADVERTISER_STREAMS = {
    "filtered-ads": FilteredAds,
    "top-products": LiveTopProducts,
    "top-ctr": LiveTopCtr,
    "daily-close": DailyClose,
}
OTHER_STREAMS = {
    "latest-rankings": LatestRankings,
    "click-bursts": ClickBursts,
    "request-load": RequestLoad,
}

# The parameters of named queries that can be set from the command line, and how each is read.
QUERY_OPTIONS = {
    "first_date": date.fromisoformat,
    "run_date": date.fromisoformat,
    "advertiser": str,
    "output_dir": str,
}

LOCATION_HELP = "Parquet path, path or pattern ending in .csv, or table:NAME"


def daily(spark: SparkSession, options: Namespace) -> None:
    """Filter the logs, rank by both models and publish, for one run date."""
    inputs = read_inputs(spark, vars(options))
    store = RankingStore(spark, options.output_dir, _build_database(options))
    DailyRun(inputs, store, options.run_date, options.list_length).run(
        options.resume, not options.rankings_only
    )


def filter_task(spark: SparkSession, options: Namespace) -> None:
    """Snapshot both filtered logs of a run date, as a task of its own."""
    inputs = read_inputs(spark, vars(options))
    separate_tasks.filter_task(
        inputs, RankingStore(spark, options.output_dir), options.run_date
    )


def rank_task(spark: SparkSession, options: Namespace) -> None:
    """Rank one model's filtered snapshot, as a task of its own."""
    separate_tasks.rank_task(
        get_model_by_name(options.model),
        RankingStore(spark, options.output_dir),
        options.run_date,
    )


def publish_task(spark: SparkSession, options: Namespace) -> None:
    """Load both ranking snapshots of a run date into their tables, as a task of its own."""
    separate_tasks.publish_task(
        RankingStore(spark, options.output_dir, _build_database(options)),
        options.run_date,
    )


def append_log(spark: SparkSession, options: Namespace) -> None:
    """Add one named delivery to a log that is stored by day of arrival."""
    rows = read_table(spark, options.rows, TABLE_SCHEMAS["ads_views"])
    ArrivalLog(spark, options.output_dir, rows.schema).append(options.delivery, rows)


def compact_log(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of a stored log, and print the days rewritten."""
    print(
        *ArrivalLog.open(spark, options.output_dir).compact(options.file_mb << 20),
        sep="\n",
    )


def unused_folders(spark: SparkSession, options: Namespace) -> None:
    """Print the superseded folders of an updated table, for a retention job."""
    print(*VersionedTable.open(spark, options.table).unused_folders(), sep="\n")


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Load the new CSV uploads of a folder into typed tables."""
    LogWarehouse(spark, options.output_dir).ingest(
        read_upload_folder(spark, options.uploads)
    )


def merge_totals(spark: SparkSession, options: Namespace) -> None:
    """Add one named delivery of log rows to the running totals."""
    ads, views = (
        read_table(spark, getattr(options, name), TABLE_SCHEMAS[name])
        for name in ("ads_views", "product_views")
    )
    RunningTotals(spark, options.output_dir).merge(options.batch, ads, views)


def recommendations(spark: SparkSession, options: Namespace) -> None:
    """Print an advertiser's current recommendations as JSON."""
    print(
        _build_read_service(spark, options).recommendations(
            options.advertiser, options.model
        )
    )


def history(spark: SparkSession, options: Namespace) -> None:
    """Print an advertiser's seven-day history as JSON."""
    print(_build_read_service(spark, options).history(options.advertiser))


def stats(spark: SparkSession, options: Namespace) -> None:
    """Print the number of advertisers served as JSON."""
    print(_build_read_service(spark, options).stats())


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in an inbox."""
    static = {}
    if "advertiser_ids" in options:
        static["advertisers"] = read_table(
            spark, options.advertiser_ids, TABLE_SCHEMAS["advertiser_ids"]
        )
    options.job(spark, options.output_dir, **static).start_on_folders(
        options.inbox, options.every
    ).awaitTermination()


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a data folder, and show or save its result."""
    given = {
        name: value
        for name, value in vars(options).items()
        if name in QUERY_OPTIONS and value is not None
    }
    if "jdbc_url" in options:
        given["database"] = _build_database(options)
    result = options.function(spark, options.data_dir, **given)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def spark_setting(text: str) -> tuple[str, str]:
    """Split ``KEY=VALUE``; ``ValueError`` for anything else."""
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each sets ``command`` to the function that carries it out."""
    parser = ArgumentParser(
        prog="shelfrank", description="Product recommendations for advertisers."
    )
    parser.add_argument(
        "--local",
        metavar="CORES",
        help="run on this machine, with this many cores or *",
    )
    parser.add_argument(
        "--conf",
        type=spark_setting,
        action="append",
        metavar="KEY=VALUE",
        help="override a setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *folders: str, tables: Sequence[str] = ()
    ) -> ArgumentParser:
        arguments = commands.add_parser(
            _to_kebab_case(command.__name__), help=_docstring_summary(command)
        )
        arguments.set_defaults(command=command)
        _add_location_args(arguments, folders, tables)
        return arguments

    arguments = _add_run_date_arg(
        _add_database_args(add(daily, "output_dir", tables=INPUT_TABLES))
    )
    arguments.add_argument("--list-length", type=int, default=LIST_LENGTH)
    arguments.add_argument(
        "--resume",
        action="store_true",
        help="keep the snapshots that an earlier attempt completed",
    )
    arguments.add_argument(
        "--rankings-only",
        action="store_true",
        help="write no snapshots of the filtered logs",
    )

    _add_run_date_arg(add(filter_task, "output_dir", tables=INPUT_TABLES))
    _add_run_date_arg(add(rank_task, "output_dir")).add_argument(
        "model", choices=[model.name for model in MODELS]
    )
    _add_run_date_arg(_add_database_args(add(publish_task, "output_dir")))

    add(append_log, "output_dir", tables=["rows"]).add_argument(
        "--delivery", required=True
    )
    add(compact_log, "output_dir").add_argument(
        "--file-mb", type=int, default=FILE_BYTES >> 20
    )
    add(unused_folders, "table")
    add(ingest, "uploads", "output_dir")
    add(merge_totals, "output_dir", tables=["ads_views", "product_views"]).add_argument(
        "--batch", required=True
    )

    arguments = _add_database_args(add(recommendations, "output_dir"))
    arguments.add_argument("advertiser")
    arguments.add_argument("model", choices=[model.name for model in MODELS])
    _add_database_args(add(history, "output_dir")).add_argument("advertiser")
    _add_database_args(add(stats, "output_dir"))

    _add_stream_subcommands(add(stream))
    _add_query_subcommands(add(query))
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out one command, then remove the scratch folders that it made."""
    options = build_parser().parse_args(arguments)
    settings = dict(options.conf or [])
    spark = (
        build_local_session(options.local, settings=settings)
        if options.local
        else build_session(settings=settings)
    )
    with temporary_scratch(spark):
        options.command(spark, options)


def _add_stream_subcommands(parser: ArgumentParser) -> None:
    jobs = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {**ACTIVE_ADVERTISER_STREAMS, **OTHER_STREAMS}.items():
        arguments = jobs.add_parser(name, help=_docstring_summary(job))
        arguments.set_defaults(job=job)
        static_tables = ["advertiser_ids"] if name in ACTIVE_ADVERTISER_STREAMS else []
        _add_location_args(arguments, ["inbox", "output_dir"], static_tables)
        arguments.add_argument(
            "--every", help="keep running, with a batch this often, such as '1 minute'"
        )


def _add_query_subcommands(parser: ArgumentParser) -> None:
    names = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in all_queries().items():
        arguments = names.add_parser(
            name,
            help=_docstring_summary(function),
            description=inspect.getdoc(function),
        )
        arguments.set_defaults(function=function)
        arguments.add_argument("data_dir")
        arguments.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        parameters = inspect.signature(function).parameters
        for option, kind in QUERY_OPTIONS.items():
            if option in parameters:
                arguments.add_argument(f"--{_to_kebab_case(option)}", type=kind)
        if "database" in parameters:
            _add_database_args(arguments)


def _add_location_args(
    parser: ArgumentParser, folders: Sequence[str], tables: Sequence[str]
) -> None:
    for name in tables:
        parser.add_argument(
            f"--{_to_kebab_case(name)}",
            required=True,
            metavar="LOCATION",
            help=LOCATION_HELP,
        )
    for name in folders:
        parser.add_argument(
            f"--{_to_kebab_case(name)}", required=True, metavar="FOLDER"
        )


def _add_run_date_arg(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--run-date", type=date.fromisoformat, required=True)
    return parser


def _add_database_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--jdbc-url", help="keep the ranking tables in this database instead of Parquet"
    )
    parser.add_argument(
        "--jdbc-properties",
        type=Path,
        help="JSON file of connection properties, such as the login",
    )
    return parser


def _build_database(options: Namespace) -> Database | None:
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    return Database(options.jdbc_url, properties) if options.jdbc_url else None


def _build_read_service(spark: SparkSession, options: Namespace) -> ReadService:
    return ReadService(
        RankingStore(spark, options.output_dir, _build_database(options))
    )


def _docstring_summary(documented: object) -> str:
    return inspect.getdoc(documented).partition("\n")[0]


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
