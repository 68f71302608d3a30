"""Load, query and check a star-schema warehouse that follows a database's change feed."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starwake.functions.calendar import DEFAULT_CALENDAR, Calendar
from starwake.functions.status import DEFAULT_STATUS
from starwake.jobs import checks, feed, loads, orders, reports
from starwake.plans import load, quality, recovery
from starwake.plans.first_load import load_snapshot
from starwake.plans.live_reports import run_materialized_report
from starwake.plans.repair import repair as repair_from
from starwake.plans.report_batch import run_all_reports
from starwake.plans.reports import DEFAULT_LIMIT, REPORTS, Report
from starwake.runtime.session import build_session
from starwake.schemas import ENTITIES, FEED_HEALTH, WAREHOUSE_TABLES, Table
from starwake.sources import broker
from starwake.sources.tables import (
    FEED_FORMATS,
    Star,
    open_star,
    read_feed,
    read_records,
    read_sources,
    register_views,
)
from starwake.sources.warehouse import Snapshot, Warehouse
from starwake.streaming import ingest
from starwake.streaming.health import start_monitor
from starwake.streaming.runner import MarkedDeliveries, stream_feed, stream_records

Arguments = argparse.Namespace

PASSED, CHECK_FAILED, REFUSED, INCOMPLETE = range(4)
MAX_PRINTED_ROWS = 100_000

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (loads, reports, checks, feed, orders)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

TABLES = {table.name: table for table in (*WAREHOUSE_TABLES, FEED_HEALTH)}
ENTITY_NAMES = tuple(entity.name for entity in ENTITIES)

_OPTION_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

_ARGUMENTS = {
    "feed": dict(help="the folder of feed files, or a data folder that holds it"),
    "warehouse": dict(help="the warehouse folder"),
    "data_dir": dict(help="a folder of input tables"),
    "store": dict(help="the monitor's own folder"),
    "broker": dict(help="Kafka bootstrap servers, as host:port,host:port"),
    "--from-files": dict(
        action="store_true",
        help="the broker argument is a folder of fetched records instead",
    ),
    "--after": dict(
        type=datetime.fromisoformat,
        help="the UTC time up to which the warehouse is complete",
    ),
    "--stored": dict(
        metavar="FOLDER",
        help="the warehouse or export to correct; by default the data folder's",
    ),
    "name": dict(choices=list(REPORTS)),
    "table": dict(choices=list(TABLES)),
    "query": dict(help="Spark SQL, with :name for each bound value"),
    "--bind": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a value for the query",
    ),
    "--entities": dict(
        nargs="+",
        choices=list(ENTITY_NAMES),
        default=ENTITY_NAMES,
        help="the source tables to load",
    ),
    "--version": dict(type=int, help="an earlier version of the warehouse"),
    "--keep-versions": dict(
        type=int, default=10, help="how many of the latest versions must stay readable"
    ),
    "--format": dict(
        choices=FEED_FORMATS, default="parquet", help="the format of the feed files"
    ),
    "--calendar": dict(
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="the days that facts may name",
    ),
    "--load-time": dict(
        type=datetime.fromisoformat,
        help="the UTC time for rows without one; now by default",
    ),
    "--check": dict(
        action="store_true",
        help="then run the quality suites, and exit with 1 if any fails",
    ),
    "--reports": dict(action="store_true", help="then give the four reports"),
    "--keep": dict(
        nargs="+",
        choices=list(REPORTS),
        default=[],
        help="reports to keep written from now on",
    ),
    "--steps": dict(
        type=int, default=1, help="commit a long backlog in this many parts"
    ),
    "--every": dict(
        type=float,
        metavar="SECONDS",
        help="keep running, rather than stop when the input is drained",
    ),
    "--step-messages": dict(
        type=int, help="commit a long backlog in steps of about this many messages"
    ),
    "--marker": dict(
        metavar="FILE",
        help="deliveries are folders, each read only once it holds this file",
    ),
    "--recover": dict(
        action="store_true",
        help="recover late messages from the folder, rather than stop",
    ),
    "--option": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a Kafka source option",
    ),
    "--status": dict(default=DEFAULT_STATUS, help="open, closed or a status code"),
    "--limit": dict(type=int, default=DEFAULT_LIMIT, help="the length of a top report"),
    "--kept": dict(
        action="store_true",
        help="answer from the figures that the loads keep, without the facts",
    ),
    "--constraints": dict(
        action="store_true", help="check the declared constraints instead of the suites"
    ),
    "--save": dict(
        metavar="FOLDER",
        help="write the whole result to this new folder instead of printing it",
    ),
    "--save-as": dict(
        choices=("parquet", "json", "csv"),
        default="parquet",
        help="the format for --save",
    ),
}


def backfill(spark: SparkSession, args: Arguments) -> int:
    """Rebuild the warehouse from the whole feed."""
    rows = read_feed(spark, args.feed, args.format)
    warehouse = Warehouse(spark, args.warehouse)
    return _run_post_load_steps(
        load.backfill(rows, warehouse, _get_entities(args), _get_calendar(args)), args
    )


def update(spark: SparkSession, args: Arguments) -> int:
    """Merge the messages that the warehouse has not taken yet."""
    rows = read_feed(spark, args.feed, args.format)
    stored = Warehouse(spark, args.warehouse).latest()
    return _run_post_load_steps(
        load.load_in_batches(
            rows, stored, args.steps, _get_entities(args), _get_maintained_reports(args)
        ),
        args,
    )


def take_over(spark: SparkSession, args: Arguments) -> int:
    """Fill the warehouse from the exported tables of another, with the feed merged in."""
    rows = read_feed(spark, args.feed, args.format)
    star = open_star(spark, args.data_dir)
    return _run_post_load_steps(
        load.migrate_warehouse(rows, star, Warehouse(spark, args.warehouse)), args
    )


def snapshot(spark: SparkSession, args: Arguments) -> int:
    """Fill the warehouse from a snapshot of the source tables."""
    sources = read_sources(spark, args.data_dir)
    warehouse = Warehouse(spark, args.warehouse)
    return _run_post_load_steps(
        load_snapshot(sources, warehouse, _get_load_time(args), _get_calendar(args)),
        args,
    )


def recover(spark: SparkSession, args: Arguments) -> int:
    """Apply the messages that arrived late as if they had come on time."""
    rows = read_feed(spark, args.feed, args.format)
    stored = _open_existing_warehouse(spark, args).latest()
    return _run_post_load_steps(recovery.recover(rows, stored), args)


def repair(spark: SparkSession, args: Arguments) -> int:
    """Fill the warehouse with stored tables, corrected from a snapshot of the source tables."""
    sources = read_sources(spark, args.data_dir)
    star = open_star(spark, args.stored or args.data_dir)
    return _run_post_load_steps(
        repair_from(
            sources, star, Warehouse(spark, args.warehouse), _get_load_time(args)
        ),
        args,
    )


def stream(spark: SparkSession, args: Arguments) -> int:
    """Keep the warehouse up to date from a folder that feed files arrive in."""
    rows = stream_feed(spark, args.feed, args.format)
    warehouse = Warehouse(spark, args.warehouse)
    marked = MarkedDeliveries(args.marker, args.format) if args.marker else None
    archive = (
        partial(read_feed, spark, args.feed, args.format) if args.recover else None
    )
    query = ingest.start_ingest(
        rows,
        warehouse,
        _get_entities(args),
        _get_maintained_reports(args),
        args.every,
        args.step_messages,
        marked,
        archive,
    )
    try:
        query.awaitTermination()
    finally:
        recovery.require_no_late_messages(warehouse.latest())
    return PASSED


def hand_over(spark: SparkSession, args: Arguments) -> int:
    """Store the offsets from which a warehouse that was loaded from files goes on with the broker."""
    records = (
        read_records(spark, args.broker, args.format)
        if args.from_files
        else _read_kafka(spark.read, args)
    )
    after_ms = args.after and (args.after - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )
    ingest.cut_over_to_broker(
        records, _open_existing_warehouse(spark, args).latest(), after_ms
    )
    return PASSED


def consume(spark: SparkSession, args: Arguments) -> int:
    """Keep the warehouse up to date from the broker's topics."""
    records = (
        stream_records(spark, args.broker, args.format)
        if args.from_files
        else _read_kafka(spark.readStream, args)
    )
    warehouse = Warehouse(spark, args.warehouse)
    source_name = "broker" if args.from_files else "kafka"
    ingest.start_broker_ingest(
        records,
        warehouse,
        _get_entities(args),
        _get_maintained_reports(args),
        args.every,
        args.step_messages,
        source_name,
    ).awaitTermination()
    return PASSED


def monitor(spark: SparkSession, args: Arguments) -> int:
    """Keep hourly figures on the volume, rejects and delay of a folder that feed files arrive in."""
    rows = stream_feed(spark, args.feed, args.format)
    start_monitor(rows, Warehouse(spark, args.store), args.every).awaitTermination()
    return PASSED


def report(spark: SparkSession, args: Arguments) -> int:
    """Give one of the four reports."""
    if args.kept:
        return _output_result(
            run_materialized_report(
                _open_existing_warehouse(spark, args).latest(),
                REPORTS[args.name],
                args.status,
                args.limit,
            ),
            args,
        )
    return _output_result(
        REPORTS[args.name].run(
            open_star(spark, args.warehouse), args.status, args.limit
        ),
        args,
    )


def sql(spark: SparkSession, args: Arguments) -> int:
    """Run a SQL query on the six tables of the star schema."""
    register_views(open_star(spark, args.warehouse))
    return _output_result(spark.sql(args.query, dict(args.bind)), args)


def check(spark: SparkSession, args: Arguments) -> int:
    """Run the quality suites, list each failed check, and exit with 1 if there is one."""
    suites = (
        quality.build_constraint_suites()
        if args.constraints
        else quality.WAREHOUSE_SUITES
    )
    return _run_quality_checks(open_star(spark, args.warehouse), suites)


def status(spark: SparkSession, args: Arguments) -> int:
    """Show the warehouse's version, its place in the feed and the size of its tables."""
    latest = _open_existing_warehouse(spark, args).latest()
    tables = {
        name: {"files": len(files), "bytes": sum(file.size for file in files.values())}
        for name, files in latest.files.items()
    }
    print(
        json.dumps(
            {"version": latest.version, **asdict(latest.progress), "tables": tables},
            indent=2,
        )
    )
    return PASSED


def export(spark: SparkSession, args: Arguments) -> int:
    """Give one of the warehouse's tables, as of its latest version or an earlier one."""
    warehouse = _open_existing_warehouse(spark, args)
    state = warehouse.at(args.version) if args.version else warehouse.latest()
    return _output_result(state.table(TABLES[args.table]), args)


def compact(spark: SparkSession, args: Arguments) -> int:
    """Rewrite the warehouse's tables into fewer, sorted files."""
    load.compact(_open_existing_warehouse(spark, args).latest())
    return PASSED


def retired(spark: SparkSession, args: Arguments) -> int:
    """List the files that only old versions use. Nothing is removed."""
    for path in _open_existing_warehouse(spark, args).retired_files(args.keep_versions):
        print(path)
    return PASSED


_OUTPUT_ARGS = ("--save", "--save-as")
_POST_LOAD_ARGS = ("--check", "--reports", *_OUTPUT_ARGS)
_STREAMING_ARGS = ("--every", "--step-messages", "--entities", "--keep")
_BROKER_ARGS = ("broker", "warehouse", "--option", "--from-files", "--format")
_COMMANDS = {
    backfill: (
        "feed",
        "warehouse",
        "--format",
        "--entities",
        "--calendar",
        *_POST_LOAD_ARGS,
    ),
    update: (
        "feed",
        "warehouse",
        "--format",
        "--entities",
        "--steps",
        "--keep",
        *_POST_LOAD_ARGS,
    ),
    take_over: ("feed", "data_dir", "warehouse", "--format", *_POST_LOAD_ARGS),
    snapshot: ("data_dir", "warehouse", "--load-time", "--calendar", *_POST_LOAD_ARGS),
    recover: ("feed", "warehouse", "--format", *_POST_LOAD_ARGS),
    repair: ("data_dir", "warehouse", "--stored", "--load-time", *_POST_LOAD_ARGS),
    stream: (
        "feed",
        "warehouse",
        "--format",
        "--marker",
        "--recover",
        *_STREAMING_ARGS,
    ),
    hand_over: (*_BROKER_ARGS, "--after", "--entities"),
    consume: (*_BROKER_ARGS, *_STREAMING_ARGS),
    monitor: ("feed", "store", "--format", "--every"),
    report: ("name", "warehouse", "--status", "--limit", "--kept", *_OUTPUT_ARGS),
    sql: ("warehouse", "query", "--bind", *_OUTPUT_ARGS),
    check: ("warehouse", "--constraints"),
    status: ("warehouse",),
    export: ("table", "warehouse", "--version", *_OUTPUT_ARGS),
    compact: ("warehouse",),
    retired: ("warehouse", "--keep-versions"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starwake").setLevel(logging.INFO)
    try:
        return args.command(spark or build_session(), args)
    except ValueError as refusal:
        print(f"starwake: {refusal}", file=sys.stderr)
        return REFUSED
    except recovery.LateMessages as lateness:
        print(f"starwake: {lateness}", file=sys.stderr)
        return INCOMPLETE


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starwake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        group, name: str, purpose: str, arguments: Sequence[str], **defaults
    ) -> argparse.ArgumentParser:
        added = group.add_parser(name, help=purpose, description=purpose)
        for argument in arguments:
            added.add_argument(argument, **_ARGUMENTS[argument])
        added.set_defaults(**defaults)
        return added

    for command, arguments in _COMMANDS.items():
        add(
            commands,
            command.__name__.replace("_", "-"),
            command.__doc__,
            arguments,
            command=command,
        )

    jobs = add(commands, "run", "Run any job on a data folder.", ()).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        job_parser = add(
            jobs,
            name,
            job.__doc__,
            ("data_dir", *_OUTPUT_ARGS),
            command=_run_job,
            job=job,
        )
        for option, default in _get_job_options(job).items():
            from_text = _OPTION_PARSERS.get(typing.get_type_hints(job)[option], str)
            job_parser.add_argument(
                f"--{option.replace('_', '-')}",
                type=from_text,
                default=default,
                help="(%(default)s)",
            )
    return parser


def _get_job_options(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _run_job(spark: SparkSession, args: Arguments) -> int:
    options = {option: getattr(args, option) for option in _get_job_options(args.job)}
    return _output_result(args.job(spark, args.data_dir, **options), args)


def _open_existing_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.versions():
        raise ValueError(f"there is no warehouse at {args.warehouse}")
    return warehouse


def _get_entities(args: Arguments) -> list[Table]:
    return [entity for entity in ENTITIES if entity.name in args.entities]


def _get_maintained_reports(args: Arguments) -> list[Report]:
    return [REPORTS[name] for name in args.keep]


def _get_calendar(args: Arguments) -> Calendar:
    return Calendar(*args.calendar) if args.calendar else DEFAULT_CALENDAR


def _get_load_time(args: Arguments) -> datetime:
    return args.load_time or datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def _read_kafka(
    reader: DataFrameReader | DataStreamReader, args: Arguments
) -> DataFrame:
    options = broker.kafka_options(args.broker, _get_entities(args), dict(args.option))
    return broker.from_kafka(reader.format("kafka").options(**options).load())


def _run_post_load_steps(loaded: Snapshot, args: Arguments) -> int:
    recovery.require_no_late_messages(loaded)
    if args.reports:
        _output_result(run_all_reports(loaded).orderBy("report_name", "position"), args)
    return (
        _run_quality_checks(loaded, quality.WAREHOUSE_SUITES) if args.check else PASSED
    )


def _run_quality_checks(star: Star, suites: quality.Suites) -> int:
    results = quality.run_suites(star, suites).collect()
    for table in suites:
        own = [result for result in results if result.table_name == table.name]
        failed = [result for result in own if not result.success]
        print(
            f"{table.name}: {len(own) - len(failed)} of {len(own)} checks passed on {own[0].element_count} rows"
        )
        for result in failed:
            print(
                f"  FAILED {result.expectation}({result.parameters}): {result.unexpected_count} unexpected"
            )
    return PASSED if all(result.success for result in results) else CHECK_FAILED


def _output_result(result: DataFrame, args: Arguments) -> int:
    """Save a result, or print it as one JSON object per line. One that is too long to print is refused, not cut."""
    if args.save:
        result.write.option("header", True).save(args.save, args.save_as)
        return PASSED
    lines = result.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).take(MAX_PRINTED_ROWS + 1)
    if len(lines) > MAX_PRINTED_ROWS:
        raise ValueError(
            f"the result has more than {MAX_PRINTED_ROWS:,} rows; write it with --save"
        )
    for (line,) in lines:
        print(line)
    return PASSED
