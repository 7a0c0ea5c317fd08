"""Command-line interface. Run ``python -m hooptrace --help`` for usage."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hooptrace import court
from hooptrace.jobs import reports, tables
from hooptrace.jobs.incremental import apply_pending_batches
from hooptrace.plans.catalog import all_queries
from hooptrace.settings import session_builder
from hooptrace.sources.season import read_table
from hooptrace.storage import write_table
from hooptrace.streaming import rebounds, tracks, windows
from hooptrace.streaming.runner import start_stream

STORED_TABLES = {
    table_cls.name: table_cls
    for table_cls in (
        tables.CanonicalPositions,
        tables.CurrentEvents,
        tables.GameDistances,
        tracks.LiveGameDistance,
        tracks.LiveSpeedZones,
        tracks.PlayerSessions,
        tracks.DistinctPositions,
        windows.FeedHealth,
        windows.TeamPosition,
        rebounds.LiveReboundTotals,
        rebounds.ReboundFrames,
    )
}

_PATH_ARG_HELP = {
    "moments": "folder of tracking CSV files",
    "events": "folder of play-by-play CSV files",
    "minutes": "CSV file of seconds played",
    "report": "report file to write or replace",
    "season": "folder of a season's Parquet tables",
    "output": "folder in which results are stored under their own names",
}


def _run_distance(spark: SparkSession, options: argparse.Namespace) -> None:
    reports.run_distance_report(spark, options.moments, options.minutes, options.report)


def _run_speed_zones(spark: SparkSession, options: argparse.Namespace) -> None:
    reports.run_speed_zone_report(
        spark, options.moments, options.report, options.frame_rate
    )


def _run_rebounds(spark: SparkSession, options: argparse.Namespace) -> None:
    reports.run_rebound_report(spark, options.moments, options.events, options.report)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    if options.output is None:
        query(spark, options.season).show(truncate=False)
    elif "output" in inspect.signature(query).parameters:
        query(spark, options.season, options.output)
    else:
        write_table(query(spark, options.season), options.output, options.name)


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    table = STORED_TABLES[options.table](spark, options.output)
    sources = {feed: read_table(spark, options.season, feed) for feed in table.feeds}
    apply_pending_batches(table, sources, options.batches)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    table = STORED_TABLES[options.table](spark, options.output)
    input_dirs = {feed: f"{options.inbox}/{feed}" for feed in table.feeds}
    start_stream(
        table, input_dirs, until_caught_up=options.until_caught_up
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "hooptrace", description="Basketball tracking analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: object, help_text: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return subparser

    add_command(
        "distance",
        _run_distance,
        "metres per 12 minutes played",
        "moments",
        "minutes",
        "report",
    )
    zones_parser = add_command(
        "speed-zones", _run_speed_zones, "runs and metres per zone", "moments", "report"
    )
    zones_parser.add_argument(
        "--frame-rate",
        type=float,
        default=court.FRAMES_PER_SECOND,
        help="frames a second",
    )
    add_command(
        "rebounds",
        _run_rebounds,
        "rebounds and the farthest catch",
        "moments",
        "events",
        "report",
    )
    add_command("list", None, "name and describe the ready-made queries")

    query_parser = add_command("query", _run_query, "run a ready-made query", "season")
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--output", help=f"{_PATH_ARG_HELP['output']}; without it, a preview is printed"
    )

    refresh_parser = add_command(
        "refresh", _run_refresh, "bring a stored table up to date", "season", "output"
    )
    refresh_parser.add_argument("table", choices=STORED_TABLES)
    refresh_parser.add_argument(
        "--batches", type=int, default=1, help="how many steps to take the news in"
    )

    stream_parser = add_command(
        "stream", _run_stream, "keep a stored table current as files arrive", "output"
    )
    stream_parser.add_argument("table", choices=STORED_TABLES)
    stream_parser.add_argument(
        "--inbox", required=True, help="holds a folder of Parquet files per table"
    )
    stream_parser.add_argument(
        "--until-caught-up", action="store_true", help="stop when no file is left"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
    else:
        options.run(
            session_builder(f"hooptrace {options.command}").getOrCreate(), options
        )
