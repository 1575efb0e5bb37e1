"""Command-line interface with one subcommand per job, intended to be run by a scheduler.

Exit codes: 0 on success, 1 on an unhandled error, 2 on a usage or configuration error, and 3 on a failed check.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkeeper.functions.times import timestamp_literal
from martkeeper.plans import defaults
from martkeeper.plans.catalog import queries as catalog_queries
from martkeeper.plans.catalog.exports import load_json_exports
from martkeeper.plans.catalog.sync import PUBLISHED, Catalog, CatalogSource
from martkeeper.plans.mail import queries as mail_queries
from martkeeper.plans.mail.load import EventStore, export_text
from martkeeper.plans.products import queries as product_queries
from martkeeper.plans.products.catalog import load_crawls
from martkeeper.plans.quality import queries as quality_queries
from martkeeper.plans.quality.history import record_check_results, check_history_table
from martkeeper.plans.quality.rules import ConfigurationError
from martkeeper.plans.quality.suite import QualitySuite, check_results_to_df
from martkeeper.plans.runs import queries as run_queries
from martkeeper.plans.runs.alerts import alert_on_failed_tasks, alert_on_overdue_runs
from martkeeper.plans.runs.monitor import run_monitor_checks
from martkeeper.session import build_session
from martkeeper.sources import schemas
from martkeeper.sources.inputs import (
    collect_control_rows,
    read_landing_stream,
    read_optional_table,
    read_table,
)
from martkeeper.sources.outbox import Outbox
from martkeeper.sources.published import Table, read_location
from martkeeper.streaming import loads, mail_monitors, task_alerts

log = logging.getLogger(__name__)

OK, MISCONFIGURED, CHECK_FAILED = 0, 2, 3

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        quality_queries,
        run_queries,
        mail_queries,
        catalog_queries,
        product_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "mail-events": (schemas.MAIL_PAGES, loads.upsert_events),
    "products": (schemas.SITE_FETCHES, loads.upsert_products),
    "window-counts": (schemas.MAIL_EVENTS, mail_monitors.count_by_window),
    "undelivered": (schemas.MAIL_EVENTS, mail_monitors.watch_undelivered),
    "sessions": (schemas.MAIL_EVENTS, mail_monitors.track_sessions),
    "duplicates": (schemas.MAIL_EVENTS, mail_monitors.watch_duplicates),
    "failed-tasks": (schemas.TASK_RUNS, task_alerts.alert_on_failures),
}


def check_marts(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check one or all marts for duplicate keys and missing rows, and record the results."""
    suite = QualitySuite.over_folder(spark, args.data)
    check_args = args.now.date(), args.target, Outbox(spark, args.outbox), args.mention
    results = (
        suite.check_mart(args.mart, *check_args)
        if args.mart
        else suite.run(*check_args)
    )
    check_results_to_df(spark, results).show(len(results), truncate=False)
    history = check_history_table(spark, args.verdicts or f"{args.target}/verdicts")
    owners = read_optional_table(spark, args.data, "mart_owners")
    record_check_results(
        history,
        check_results_to_df(spark, results),
        args.now.date(),
        owners,
        all_marts=not args.mart,
    )
    if any(result.is_error for result in results):
        return CHECK_FAILED
    return MISCONFIGURED if any(result.problem for result in results) else OK


def run_assertions(spark: SparkSession, args: argparse.Namespace) -> int:
    """Evaluate the configured SQL assertions."""
    results_df = quality_queries.sql_assertion_suite(spark, args.data)
    results_df.show(results_df.count(), truncate=False)
    return OK if results_df.where("NOT passed").isEmpty() else CHECK_FAILED


def alert_overdue_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Alert on active runs that exceed the duration threshold."""
    runs = read_location(spark, args.runs, schemas.DAG_RUNS)
    tasks = read_location(spark, args.tasks, schemas.TASK_RUNS)
    alert_on_overdue_runs(
        runs, tasks, Outbox(spark, args.outbox), args.now, args.minutes
    )


def alert_failed_tasks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Alert on failed tasks that do not already have an alert in the outbox."""
    alert_on_failed_tasks(
        read_location(spark, args.tasks, schemas.TASK_RUNS), Outbox(spark, args.outbox)
    )


def monitor_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all pending hourly checks, alerting on overdue runs at each check and on each failed task once."""
    runs = read_location(spark, args.runs, schemas.DAG_RUNS)
    tasks = read_location(spark, args.tasks, schemas.TASK_RUNS)
    run_monitor_checks(runs, tasks, Outbox(spark, args.outbox), args.now, args.minutes)


def adopt_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a published table from an existing Parquet table without copying its data."""
    Table(spark, args.target).start_from(args.source)


def repack_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a published table into fewer files with no deltas, and print its unused directories."""
    table = Table(spark, args.target)
    table.repack()
    print(*table.unused_folders(), sep="\n")


def ingest_mail(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load landed mail pages, starting from the high-water mark."""
    store = EventStore(spark, args.target)
    is_in_progress = (
        F.col("last_fetched_at") > timestamp_literal(args.now - args.settle)
        if args.settle
        else None
    )
    store.ingest(args.landing, args.by_poll, is_in_progress)
    for poll in collect_control_rows(
        store.rejected_polls().orderBy("poll_id"), "rejected polls"
    ):
        print(f"rejected poll {poll.poll_id}: {', '.join(poll.reasons)}")


def backfill_mail(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload all landed mail events, regardless of event time."""
    EventStore(spark, args.target).backfill(args.landing)


def compact_mail(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the event table, deduplicating by ID."""
    EventStore(spark, args.target).compact()


def export_mail(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the event table as comma-separated text."""
    export_text(read_table(spark, args.data, "mail_events"), args.target)


def load_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the BI tool's JSON exports into typed tables."""
    load_json_exports(spark, args.folders, args.dashboards, args.target)


def refresh_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync dashboards, elements and alerts from all pending exports."""
    source = CatalogSource.over_folder(
        spark, args.data, roots=args.roots, fallback=args.fallback, model=args.model
    )
    Catalog(spark, args.target).refresh(source)


def sync_dashboards(spark: SparkSession, args: argparse.Namespace) -> int:
    """Sync dashboards from a single export."""
    source = CatalogSource.over_folder(
        spark, args.data, roots=args.roots, fallback=args.fallback
    )
    statuses = Catalog(spark, args.target).sync_dashboards(source, args.date, args.date)
    return OK if statuses.get(args.date) == PUBLISHED else CHECK_FAILED


def sync_elements(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the elements of active dashboards from a single export."""
    Catalog(spark, args.target).sync_elements(
        CatalogSource.over_folder(spark, args.data, model=args.model), args.date
    )


def load_products(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the products reachable in stored crawls."""
    load_crawls(
        spark,
        args.source,
        args.target,
        args.seeds,
        args.domain,
        args.origin,
        args.since,
        args.images,
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that reads from a landing directory."""
    schema, job = STREAMS[args.job]
    job(read_landing_stream(spark, args.landing, schema), args.target, every=args.every)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query and either print its first rows or write the full result."""
    query = REPORTS[args.name]
    today = args.now.date()
    time_params = {
        "now": args.now,
        "today": today,
        "cutoff": today - timedelta(weeks=1),
        "cursor": args.cursor,
    }
    query_params = inspect.signature(query).parameters
    result_df = query(
        spark,
        args.data,
        **{name: value for name, value in time_params.items() if name in query_params},
    )
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=60)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    options = {
        "name": dict(
            choices=sorted(REPORTS), metavar="NAME", help="one of: %(choices)s"
        ),
        "job": dict(choices=sorted(STREAMS)),
        "--data": dict(required=True, help="folder of the input tables"),
        "--source": dict(required=True, help="location to read"),
        "--landing": dict(required=True, help="folder of landed Parquet files"),
        "--target": dict(required=True, help="location of what the job keeps"),
        "--outbox": dict(required=True, help="folder to append alerts to"),
        "--runs": dict(required=True, help="table of workflow runs"),
        "--tasks": dict(required=True, help="table of task runs"),
        "--folders": dict(required=True, help="JSON lines of folders"),
        "--dashboards": dict(required=True, help="JSON lines of dashboards"),
        "--date": dict(required=True, type=date.fromisoformat, help="export date"),
        "--out": dict(help="new folder to write the result to"),
        "--now": dict(
            type=datetime.fromisoformat,
            default=now,
            help="date or time in UTC (default: the present)",
        ),
        "--cursor": dict(
            type=datetime.fromisoformat,
            default=datetime.min,
            help="time from which to serve a page",
        ),
        "--verdicts": dict(
            help="location of the table of all verdicts (default: verdicts under the target)"
        ),
        "--by-poll": dict(
            action="store_true",
            help="advance the mark after each poll, not once per load",
        ),
        "--settle": dict(
            type=_minutes,
            help="hold back the polls that have a page younger than so many minutes",
        ),
        "--images": dict(
            action="store_true",
            help="keep only downloaded images, with their stored paths",
        ),
        "--mart": dict(help="check this mart only"),
        "--mention": dict(
            default=defaults.TEAM_MENTION, help="whom quality alerts address"
        ),
        "--minutes": dict(
            type=_minutes,
            default=defaults.OVERDUE_AFTER,
            help="age from which a run is overdue",
        ),
        "--roots": dict(
            nargs="+", default=defaults.ROOT_FOLDERS, help="names of the root folders"
        ),
        "--fallback": dict(
            default=defaults.FALLBACK_CREATOR,
            help="creator of dashboards that no employee owns",
        ),
        "--model": dict(
            default=defaults.TRACKED_MODEL, help="the BI model that reads the marts"
        ),
        "--seeds": dict(
            nargs="+", help="first listing pages (default: those of all categories)"
        ),
        "--domain": dict(default=defaults.SHOP_DOMAIN, help="the allowed domain"),
        "--origin": dict(
            default=defaults.SHOP_ORIGIN, help="what product paths are appended to"
        ),
        "--since": dict(
            type=date.fromisoformat, default=date.min, help="first crawl date to load"
        ),
        "--every": dict(
            type=_minutes, help="keep running, with a batch every so many minutes"
        ),
    }
    commands = {
        check_marts: "--data --target --outbox --verdicts --mart --now --mention",
        run_assertions: "--data",
        alert_overdue_runs: "--runs --tasks --outbox --now --minutes",
        alert_failed_tasks: "--tasks --outbox",
        monitor_runs: "--runs --tasks --outbox --now --minutes",
        adopt_table: "--source --target",
        repack_table: "--target",
        ingest_mail: "--landing --target --by-poll --settle --now",
        backfill_mail: "--landing --target",
        compact_mail: "--target",
        export_mail: "--data --target",
        load_exports: "--folders --dashboards --target",
        refresh_catalog: "--data --target --roots --fallback --model",
        sync_dashboards: "--data --target --date --roots --fallback",
        sync_elements: "--data --target --date --model",
        load_products: "--source --target --seeds --domain --origin --since --images",
        stream: "job --landing --target --every",
        report: "name --data --now --cursor --out",
    }
    parser = argparse.ArgumentParser(prog="martkeeper", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, flags in commands.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for flag in flags.split():
            subparser.add_argument(flag, **options[flag])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the requested command and return its exit code."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(argv)
    try:
        return (
            args.command(spark or build_session(settings=dict(args.conf)), args) or OK
        )
    except ConfigurationError as error:
        log.error("%s", error)
        return MISCONFIGURED
