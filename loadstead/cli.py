"""The command line: run jobs, streams and queries by name, and look after their targets."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loadstead import schemas
from loadstead.functions.clock import utc_now
from loadstead.jobs import JOBS, REGULAR_JOBS, Run, run_jobs, count_target_rows
from loadstead.plans import maintenance
from loadstead.plans.ace_report import ACE_LOAD
from loadstead.plans.append_loads import DeltaLoad
from loadstead.plans.delta_loads import MEMBER_LOAD, PROJECT_TIME_LOAD, SCORECARD_LOAD
from loadstead.plans.erasure import erase_members
from loadstead.plans.sql_reports import load_report
from loadstead.quality.verification import vertical_table_verification
from loadstead.queries import QUERIES, TARGET_AUDITS, bind_parameters
from loadstead.session import build_session
from loadstead.sources.database import Database, get_jdbc_options
from loadstead.sources.objects import ObjectFolder
from loadstead.sources.raw import read_raw, read_routes, register_views, scan
from loadstead.sources.store import Store
from loadstead.sources.warehouse import Warehouse
from loadstead.streaming.runner import STREAMS, StreamRun

SOURCE_HELP = "a folder of <table>.parquet, or catalog:<database>"

LOADS_BY_TABLE = {
    load.table: load
    for load in (ACE_LOAD, MEMBER_LOAD, PROJECT_TIME_LOAD, SCORECARD_LOAD)
}
SOURCES_BY_TABLE = {
    MEMBER_LOAD.table: schemas.MEMBER_LIST,
    PROJECT_TIME_LOAD.table: schemas.PROJECT_TIME,
    SCORECARD_LOAD.table: schemas.PROJECT_SCORECARDS,
}

Action = Callable[[SparkSession, argparse.Namespace], int | None]


def _clock(text: str) -> datetime:
    return utc_now() if text == "now" else datetime.fromisoformat(text)


def _assignment(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _open_target(spark: SparkSession, arguments: argparse.Namespace) -> Store:
    if not arguments.target.startswith("jdbc:"):
        return Warehouse(spark, arguments.target)
    file_options = (
        json.loads(arguments.database_options.read_text())
        if arguments.database_options
        else {}
    )
    return Database(
        spark, {**get_jdbc_options(spark), **file_options, "url": arguments.target}
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    target = _open_target(spark, arguments)
    objects_path = arguments.objects or (
        target.root if isinstance(target, Warehouse) else None
    )
    context = Run(
        source=arguments.source,
        target=target,
        objects=ObjectFolder(spark, objects_path) if objects_path else None,
        files=arguments.files,
        routes_source=arguments.routes,
        run_time=arguments.run_time,
        ignored=arguments.ignore,
        parameters=dict(arguments.set),
        create=arguments.create,
        source_tables=dict(arguments.source_table),
        target_tables=dict(arguments.target_table),
        single_extract=arguments.single_extract,
        on_error=arguments.on_error,
    )
    job_names = [
        job
        for name in arguments.jobs
        for job in (REGULAR_JOBS if name == "all" else [name])
    ]
    statuses = run_jobs(job_names, context, arguments.progress)
    print(json.dumps(statuses))
    if arguments.count:
        for row in count_target_rows(list(statuses), context).collect():
            print(json.dumps(row.asDict()))
    return int(arguments.strict and "incomplete" in statuses.values())


def _verify(spark: SparkSession, arguments: argparse.Namespace) -> int:
    results = vertical_table_verification(
        spark, arguments.source, _open_target(spark, arguments)
    ).collect()
    for result in results:
        print(json.dumps(result.asDict()))
    return int(any(result.status != "verified" for result in results))


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    target = Warehouse(spark, arguments.target)
    stream_run = StreamRun(
        arguments.inbox, target, arguments.source, arguments.interval, arguments.run_no
    )
    STREAMS[arguments.stream](stream_run).awaitTermination()


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.query]
    if arguments.target and query not in TARGET_AUDITS:
        raise ValueError(
            f"only {', '.join(audit.__name__ for audit in TARGET_AUDITS)} read a target"
        )
    query_args = (
        [arguments.source, _open_target(spark, arguments)]
        if arguments.target
        else [arguments.source]
    )
    _write_or_show(
        bind_parameters(query, dict(arguments.set))(spark, *query_args),
        arguments.output,
    )


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    statement = arguments.statement.lower()
    if arguments.source:
        referenced_tables = [
            table for table in schemas.RAW_TABLES if table.name in statement
        ]
        register_views(
            {
                table.name: read_raw(spark, arguments.source, table)
                for table in referenced_tables
            }
        )
    if arguments.target:
        Warehouse(spark, arguments.target).register_views(
            lambda table: table.lower() in statement
        )
    _write_or_show(spark.sql(arguments.statement), arguments.output)


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    target = _open_target(spark, arguments)
    statement = arguments.sql_file.read_text(encoding="utf-8")
    views = dict(arguments.view)
    run_time = arguments.run_time
    load_report(
        arguments.source,
        views,
        statement,
        target,
        arguments.table,
        run_time,
        arguments.create,
    )


def _read(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(
        Warehouse(spark, arguments.target).read(arguments.table), arguments.output
    )


def _tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    snapshot = Warehouse(spark, arguments.target).snapshot()
    for table in snapshot.tables():
        print(json.dumps({"table": table, "folders": snapshot.folders(table)}))


def _unused(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for folder in Warehouse(spark, arguments.target).unused_folders(
        timedelta(days=arguments.days)
    ):
        print(folder)


def _backup(spark: SparkSession, arguments: argparse.Namespace) -> None:
    maintenance.back_up(
        Warehouse(spark, arguments.target), arguments.table, arguments.label
    )


def _restore(spark: SparkSession, arguments: argparse.Namespace) -> None:
    maintenance.restore(
        Warehouse(spark, arguments.target), arguments.table, arguments.label
    )


def _merge_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    maintenance.compact_small_files(Warehouse(spark, arguments.target), arguments.table)


def _resolve_load(arguments: argparse.Namespace) -> DeltaLoad:
    return replace(
        LOADS_BY_TABLE[arguments.table], table=arguments.stored_as or arguments.table
    )


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    maintenance.compact(_resolve_load(arguments), Warehouse(spark, arguments.target))


def _migrate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    load = replace(_resolve_load(arguments), ignored=arguments.ignore)
    maintenance.migrate_fingerprints(load, Warehouse(spark, arguments.target))


def _retract(spark: SparkSession, arguments: argparse.Namespace) -> None:
    raw_table = SOURCES_BY_TABLE[arguments.table]
    extracts = read_raw(
        spark,
        arguments.source,
        replace(raw_table, name=arguments.source_table or raw_table.name),
    )
    maintenance.retract(
        _resolve_load(arguments),
        extracts,
        Warehouse(spark, arguments.target),
        arguments.extract,
    )


def _erase(spark: SparkSession, arguments: argparse.Namespace) -> int:
    source = arguments.source
    target = Warehouse(spark, arguments.target)
    members = scan(spark, source, arguments.members)
    routes = read_routes(spark, source)
    entries = read_raw(
        spark, source, replace(schemas.TIMESHEET_ENTRIES, name=arguments.source_table)
    )
    folders_to_delete = erase_members(
        members, entries, routes, target, arguments.stored_as
    )
    for folder in folders_to_delete:
        print(folder)
    return int(bool(folders_to_delete))


def _add_command(
    commands, name: str, action: Action, help_text: str
) -> argparse.ArgumentParser:
    parser = commands.add_parser(name, help=help_text, description=help_text)
    parser.set_defaults(action=action)
    return parser


def _add_source_and_target(
    parser: argparse.ArgumentParser, needs_target: bool = True
) -> None:
    parser.add_argument("--source", required=True, help=SOURCE_HELP)
    parser.add_argument(
        "--target", required=needs_target, help="a warehouse folder, or a jdbc: address"
    )
    parser.add_argument(
        "--database-options",
        type=Path,
        help="a JSON file of JDBC options, such as user and password",
    )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_assignment,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


def _add_run(commands) -> None:
    parser = _add_command(commands, "run", _run, "run batch jobs")
    _add_source_and_target(parser)
    _add_key_value_option(
        parser, "--set", "NAME=VALUE", "a parameter of a job that keeps derived tables"
    )
    _add_key_value_option(
        parser,
        "--source-table",
        "USUAL=YOURS",
        "the name that a raw table has in your source",
    )
    _add_key_value_option(
        parser,
        "--target-table",
        "USUAL=YOURS",
        "the name that an append-only table has in your target",
    )
    add_arg = parser.add_argument
    add_arg(
        "jobs",
        nargs="+",
        choices=["all", *JOBS],
        metavar="job",
        help="any of %(choices)s",
    )
    add_arg(
        "--objects",
        help="the folder or bucket for landed files and the CSV export, if not the target folder",
    )
    add_arg("--routes", help="another source from which to take the table of routes")
    add_arg(
        "--files",
        help="a folder of raw files: a synced document site, or the JSON-lines feed",
    )
    add_arg(
        "--run-time",
        type=_clock,
        help='the clock of the loads: "now", or a time in UTC or with an offset',
    )
    add_arg(
        "--ignore",
        action="append",
        default=[],
        metavar="COLUMN",
        help="leave a column out of a new fingerprint",
    )
    add_arg(
        "--single-extract",
        action="store_true",
        help="the raw tables hold one extract and no extracted_at",
    )
    add_arg(
        "--on-error",
        choices=["fail", "null"],
        default="fail",
        help="what an unreadable raw value leads to",
    )
    add_arg(
        "--progress",
        help="a folder of this run's own, with which a second start skips finished jobs",
    )
    add_arg(
        "--create", action="store_true", help="create target tables that do not exist"
    )
    add_arg(
        "--count",
        action="store_true",
        help="afterwards, print how many rows each target holds",
    )
    add_arg(
        "--strict",
        action="store_true",
        help="exit with status 1 if the load of any route failed",
    )


def _add_report(commands) -> None:
    parser = _add_command(
        commands,
        "report",
        _report,
        "append the new rows of your own SQL report to a table",
    )
    _add_source_and_target(parser)
    _add_key_value_option(
        parser,
        "--view",
        "VIEW=TABLE",
        "a table of the source, under the name by which the report knows it",
    )
    add_arg = parser.add_argument
    add_arg("sql_file", type=Path)
    add_arg("table")
    add_arg(
        "--run-time",
        type=_clock,
        default="now",
        help="the time with which new rows are stamped",
    )
    add_arg(
        "--create", action="store_true", help="create the table if it does not exist"
    )


def _add_stream(commands) -> None:
    add_arg = _add_command(
        commands, "stream", _stream, "start or resume a stream"
    ).add_argument
    add_arg("stream", choices=STREAMS, metavar="stream", help="one of %(choices)s")
    add_arg(
        "--inbox",
        required=True,
        help="the folder under which files arrive, a subfolder per table",
    )
    add_arg("--target", required=True, help="a warehouse folder")
    add_arg("--source", help=f"where the routes are: {SOURCE_HELP}")
    add_arg(
        "--interval",
        help='keep polling this often, such as "1 minute", instead of ending',
    )
    add_arg(
        "--run-no",
        type=int,
        default=1,
        help="the number with which the feed ingest stamps its lines",
    )


def _add_reading(commands) -> None:
    query_parser = _add_command(
        commands,
        "query",
        _query,
        "compute a report or check, or try out a job on an empty target",
    )
    query_parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of %(choices)s"
    )
    _add_source_and_target(query_parser, needs_target=False)
    _add_key_value_option(
        query_parser, "--set", "NAME=VALUE", "a parameter of the query"
    )

    _add_source_and_target(
        _add_command(
            commands, "verify", _verify, "compare the vertical tables with their source"
        )
    )

    sql_parser = _add_command(
        commands,
        "sql",
        _sql,
        "run Spark SQL over the mapped raw tables and a warehouse's tables",
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--source", help=SOURCE_HELP)
    sql_parser.add_argument("--target", help="a warehouse folder")

    read_parser = _add_command(commands, "read", _read, "read a warehouse table")
    read_parser.add_argument("table")
    read_parser.add_argument("--target", required=True, help="a warehouse folder")

    for parser in (query_parser, sql_parser, read_parser):
        parser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; otherwise a preview is printed",
        )


def _add_upkeep(commands) -> None:
    def add_subcommand(
        name: str, action: Action, help_text: str, *positional_args: str
    ) -> argparse.ArgumentParser:
        parser = _add_command(commands, name, action, help_text)
        for arg_name in positional_args:
            parser.add_argument(arg_name)
        parser.add_argument("--target", required=True, help="a warehouse folder")
        return parser

    add_subcommand(
        "tables",
        _tables,
        "list a warehouse's tables with the Parquet folders that hold them",
    )
    add_subcommand(
        "backup",
        _backup,
        "keep a table's present contents under a label",
        "table",
        "label",
    )
    add_subcommand(
        "restore", _restore, "roll a table back to a label", "table", "label"
    )
    add_subcommand(
        "merge-files",
        _merge_files,
        "rewrite a table's many small appends as a few large files",
        "table",
    )

    unused_parser = add_subcommand(
        "unused", _unused, "list the data folders that no table or backup needs"
    )
    unused_parser.add_argument(
        "--days",
        type=float,
        default=7,
        help="leave out folders that changed within this many days",
    )

    compact_parser = add_subcommand(
        "compact",
        _compact,
        "shrink a table of whole reports to one row per distinct row",
    )
    compact_parser.add_argument("table", choices=[ACE_LOAD.table])

    migrate_parser = add_subcommand(
        "migrate",
        _migrate,
        "re-key an append-only table for runs that ignore other columns",
    )
    migrate_parser.add_argument("table", choices=LOADS_BY_TABLE)
    migrate_parser.add_argument(
        "--ignore",
        action="append",
        default=[],
        metavar="COLUMN",
        help="a column to leave out",
    )

    retract_parser = add_subcommand(
        "retract", _retract, "take a faulty extract out of a delta table"
    )
    retract_parser.add_argument("table", choices=SOURCES_BY_TABLE)
    retract_parser.add_argument(
        "extract", type=datetime.fromisoformat, help="its extracted_at"
    )
    retract_parser.add_argument("--source", required=True, help=SOURCE_HELP)
    retract_parser.add_argument(
        "--source-table", help="the name that the raw table has in your source"
    )

    erase_parser = add_subcommand(
        "erase",
        _erase,
        "blank members' personal values, and list the old folders that must still go",
    )
    erase_parser.add_argument(
        "members", help="a table of the source with the member_recid of those to erase"
    )
    erase_parser.add_argument("--source", required=True, help=SOURCE_HELP)
    erase_parser.add_argument(
        "--source-table",
        default=schemas.TIMESHEET_ENTRIES.name,
        help="the timesheet's name there",
    )
    erase_parser.add_argument(
        "--stored-as",
        default=MEMBER_LOAD.table,
        help="the name that the staff log has in your target",
    )

    for parser in (compact_parser, migrate_parser, retract_parser):
        parser.add_argument(
            "--stored-as", help="the name that the table has in your target"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="loadstead", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    for add_commands in (_add_run, _add_report, _add_stream, _add_reading, _add_upkeep):
        add_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loadstead").setLevel(logging.INFO)
    return arguments.action(spark or build_session("loadstead"), arguments) or 0
