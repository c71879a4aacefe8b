"""Queries and jobs over the tables of a peer-reviewed school."""

import inspect
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, time
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from peerlake.imports import deliveries, folders, write_rules
from peerlake.jobs import (
    badge_loads,
    exports,
    ledger_repair,
    publishing,
    replication,
    restore,
)
from peerlake.plans.catalog import QUERIES
from peerlake.plans.defaults import YEAR_END
from peerlake.reports import sql_api
from peerlake.reports.standard import ReportParameters
from peerlake.schema import TABLES, get_ddl
from peerlake.session import build_session
from peerlake.sources import files
from peerlake.sources.scratch import temporary_tables
from peerlake.sources.store import Store, open_school
from peerlake.streaming import ingest, views
from peerlake.streaming.inbox import read_inbox
from peerlake.writes import calls, open_work
from peerlake.writes.batch import ACCEPTED
from peerlake.writes.gradings import GradingTarget
from peerlake.writes.requests import REQUEST_LOG, REQUEST_LOOKUPS, apply_requests

# Each streaming job, with the tables or feeds that it reads.
_STREAMS = {
    "requests": (ingest.stream_requests, ["requests"]),
    "xp": (ingest.stream_xp, ["requests"]),
    "badge_files": (ingest.stream_badge_files, ["import_lines"]),
    "ledger": (views.stream_ledger, ["p2p"]),
    "campus_presence": (views.stream_campus_presence, ["time_tracking"]),
    "check_outcomes": (views.stream_check_outcomes, ["p2p", "verter"]),
    "top_task_per_day": (views.stream_top_task_per_day, ["checks"]),
}


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


def _get_query_options(query: Callable[..., DataFrame]) -> dict[str, Any]:
    return inspect.getfullargspec(query).kwonlydefaults or {}


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a store or a folder of Parquet tables."""
    query = QUERIES[args.query]
    options = {name: getattr(args, name) for name in _get_query_options(query)}
    _output_result(query(spark, args.data, **options), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement that may use the tables and call the standard reports."""
    _output_result(sql_api.run(open_school(spark, args.data), args.statement), args)


def _init(spark: SparkSession, args: Namespace) -> None:
    """Make a store, empty or from existing tables."""
    print(Store.create(spark, args.store, args.source).root)


def _import(spark: SparkSession, args: Namespace) -> None:
    """Import a folder of ten CSV files, or one table's file, whole or not at all."""
    store = Store.open(spark, args.store)
    if args.table:
        log = folders.import_file(store, args.table, args.path, args.sep, args.load)
    else:
        log = folders.import_folder(store, args.path, args.sep, args.load)
    log.drop("first_fault").show(truncate=False)
    verdict = log.first()
    if verdict.status != deliveries.LOADED:
        raise SystemExit(
            f"{args.path} was refused: {verdict.status} ({verdict.first_fault})"
        )


def _salvage(spark: SparkSession, args: Namespace) -> None:
    """Import the good lines of a folder of CSV files, and quarantine the others."""
    log = folders.salvage_folder(Store.open(spark, args.store), args.path, args.sep)
    log.groupBy("outcome").count().orderBy("outcome").show()


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the ten tables, or one, as CSV."""
    school = open_school(spark, args.data)
    if args.table:
        print(exports.export_table(school, args.table, args.target, args.sep))
    else:
        exports.export_school(school, args.target, args.sep).show(truncate=False)


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore an export into a new store."""
    restored = restore.restore(spark, args.folder, args.store, args.sep)
    restore.profile_tables(restored).show()
    print(f"{restored.table(restore.VIOLATIONS).count()} rows in {restore.VIOLATIONS}")


def _diff(spark: SparkSession, args: Namespace) -> None:
    """Write every row that differs between two stores, versions of a store or folders of tables."""
    old = replication.open_state(spark, args.old, args.old_version)
    new = replication.open_state(spark, args.new, args.new_version)
    replication.write_changes(old, new, args.changes)
    counts = replication.read_changes(spark, args.changes).groupBy(
        "table_name", "change_type"
    )
    counts.count().orderBy("table_name", "change_type").show(3 * len(TABLES))


def _replicate(spark: SparkSession, args: Namespace) -> None:
    """Bring a store up to date from the changes that `diff` wrote."""
    changes = replication.read_changes(spark, args.changes)
    replication.apply_changes(Store.open(spark, args.store), changes)


def _apply(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet log of review, grading and XP requests."""
    requests = spark.read.schema(get_ddl("requests")).parquet(args.requests)
    target = GradingTarget(args.grading_target)
    applied = apply_requests(
        Store.open(spark, args.store), requests, target, args.strict
    )
    applied.table(REQUEST_LOG).groupBy("outcome").count().orderBy("outcome").show(
        truncate=False
    )


def _print_call_result(call: Row) -> None:
    if call.outcome != ACCEPTED:
        raise SystemExit(f"call {call.call_no} was refused: {call.outcome}")
    print(f"call {call.call_no} was recorded for check {call.applied_check_id}")


def _review(spark: SparkSession, args: Namespace) -> None:
    """Open or close one peer review."""
    event = args.peer, args.reviewer, args.task, args.state, args.at
    _print_call_result(
        calls.record_review(Store.open(spark, args.store), *event, args.today)
    )


def _grade(spark: SparkSession, args: Namespace) -> None:
    """Record one event of the automatic grader."""
    event = args.peer, args.task, args.state, args.at
    _print_call_result(
        calls.record_grading(Store.open(spark, args.store), *event, args.today)
    )


def _award(spark: SparkSession, args: Namespace) -> None:
    """Award XP for one check."""
    _print_call_result(
        calls.award_xp(
            Store.open(spark, args.store), int(args.check_id), int(args.amount)
        )
    )


def _track(spark: SparkSession, args: Namespace) -> None:
    """Start keeping the list of unfinished work, and lay the store out for single calls."""
    open_work.track_open_work(Store.open(spark, args.store)).laid_out(REQUEST_LOOKUPS)


def _open_work(spark: SparkSession, args: Namespace) -> None:
    """List the reviews, gradings and awards that are still due, for one peer or for all."""
    _output_result(
        open_work.unfinished_work(Store.open(spark, args.store), args.peer), args
    )


def _repair_ledger(spark: SparkSession, args: Namespace) -> None:
    """Set the ledger to one row per pair and one point per started review."""
    repairs = ledger_repair.repair_ledger(Store.open(spark, args.store))
    repairs.groupBy("action").count().orderBy("action").show()


def _merge_badges(spark: SparkSession, args: Namespace) -> None:
    """Merge one Parquet load of swipes into the daily attendance table."""
    swipes = spark.read.schema(get_ddl("time_tracking")).parquet(args.swipes)
    badge_loads.merge_badge_load(Store.open(spark, args.store), swipes, args.load_id)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in `<inbox>/<table or feed>`."""
    job, names = _STREAMS[args.job]
    streams = [read_inbox(spark, files.join(args.inbox, name), name) for name in names]
    job(
        Store.open(spark, args.store), *streams, interval=args.interval
    ).awaitTermination()


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the standard reports on a store's current state as tables of a target store."""
    given = {name: getattr(args, name) for name in asdict(YEAR_END)}
    pairs = {
        name: tuple(value) for name, value in given.items() if isinstance(value, list)
    }
    source = Store.open(spark, args.store).snapshot()
    target = Store(spark, args.target)
    published = publishing.publish_reports(
        source, target, ReportParameters(**given | pairs)
    )
    published.show(truncate=False)


def _table(spark: SparkSession, args: Namespace) -> None:
    """Read any table of a store, such as a log or a published report."""
    _output_result(Store.open(spark, args.store).table(args.name), args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a store's tables as one folder each."""
    Store.open(spark, args.store).compact(args.tables)


def _add_options(parser: ArgumentParser, defaults: dict[str, Any]) -> None:
    """Add one option for each default, taking values of the default's type."""
    for name, default in defaults.items():
        if isinstance(default, bool):
            how = {"action": BooleanOptionalAction}
        elif isinstance(default, tuple):
            how = {"nargs": "+"}
        elif isinstance(default, date | time):
            how = {"type": type(default).fromisoformat}
        else:
            how = {"type": str if default is None else type(default)}
        flag = "--" + name.replace("_", "-")
        parser.add_argument(flag, default=default, help="default: %(default)s", **how)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="peerlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    output = {"out": None, "rows": 20}

    def command(action: Callable, *arguments: str, **options: Any) -> ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for argument in arguments:
            added.add_argument(argument)
        _add_options(added, options)
        added.set_defaults(action=action)
        return added

    queries = command(_run).add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        added = queries.add_parser(name, help=query.__doc__, description=query.__doc__)
        added.add_argument("data")
        _add_options(added, _get_query_options(query) | output)

    command(_sql, "data", "statement", **output)
    command(_init, "store", source=None)
    importing = command(_import, "store", "path", sep=",")
    importing.add_argument("--table", choices=TABLES)
    for flag, load, effect in (
        ("--write-rules", write_rules.load_with_write_rules, "pay points and guard XP"),
        (
            "--strict-rules",
            write_rules.load_strictly,
            "the same, but refused XP ends the import",
        ),
    ):
        importing.add_argument(
            flag, dest="load", action="store_const", const=load, help=effect
        )
    importing.set_defaults(load=deliveries.load_as_delivered)
    command(_salvage, "store", "path", sep=",")
    command(_export, "data", "target", sep=",").add_argument("--table", choices=TABLES)
    command(_restore, "folder", "store", sep=",")
    comparing = command(_diff, "old", "new", "changes")
    for flag in ("--old-version", "--new-version"):
        comparing.add_argument(
            flag, type=int, help="default: the store's current version"
        )
    command(_replicate, "changes", "store")
    command(_apply, "store", "requests", strict=False).add_argument(
        "--grading-target",
        choices=[target.value for target in GradingTarget],
        default=GradingTarget.LAST_REVIEWED.value,
    )
    now = {"at": datetime.now().time().replace(microsecond=0), "today": date.today()}
    command(_review, "store", "peer", "reviewer", "task", "state", **now)
    command(_grade, "store", "peer", "task", "state", **now)
    command(_award, "store", "check_id", "amount")
    command(_track, "store")
    command(_open_work, "store", peer=None, **output)
    command(_repair_ledger, "store")
    command(_merge_badges, "store", "swipes", "load_id")
    command(_stream, "store", "inbox", interval=None).add_argument(
        "job", choices=_STREAMS
    )
    command(_publish, "store", "target", **asdict(YEAR_END) | {"today": date.today()})
    command(_table, "store", "name", **output)
    command(_compact, "store").add_argument("tables", nargs="*")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_tables(spark):
            args.action(spark, args)
    except (
        AnalysisException,
        OSError,
        ValueError,
        files.ConcurrentWriteError,
    ) as error:
        raise SystemExit(f"peerlake: {error}") from error
