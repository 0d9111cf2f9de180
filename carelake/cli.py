"""Command-line interface: `python -m carelake <command> ...`."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession

from carelake.catalogue import QUERIES
from carelake.ingest.checks import audit_tables
from carelake.plans import (
    application,
    dashboard,
    exports,
    loading,
    summaries,
    withdrawing,
)
from carelake.plans.resubmitting import resubmit
from carelake.schema import FEEDS
from carelake.session import session_builder
from carelake.sources import csv_files
from carelake.sources.lines import (
    ConflictingReleaseDateError,
    resolve_release_dates,
    read_feed_lines,
)
from carelake.sources.scratch import staging
from carelake.sources.store import Store, create_tables
from carelake.streaming.loaders import start_file_loader, start_loader
from carelake.streaming.running import StreamRunner

SUCCESS, FAILURE = 0, 1

# Errors that the user can fix, reported with a message rather than a traceback.
_USER_ERRORS = (
    ConflictingReleaseDateError,
    AnalysisException,
    FileNotFoundError,
    application.StoreIntegrityError,
    dashboard.WeekNotLoadedError,
    withdrawing.LedgerNotFoundError,
)


def set_up(spark: SparkSession, args: Namespace) -> int:
    """Create any missing tables in the store."""
    store = create_tables(spark, args.store, args.reset)
    if args.ledger:
        withdrawing.initialize_ledger(store)
    return SUCCESS


def check_files(spark: SparkSession, args: Namespace) -> int:
    """Validate input CSV files without loading them."""
    statuses = set()
    with staging(spark):
        for feed, lines in read_feed_lines(
            spark, args.weekly, _parse_release_dates(args)
        ).items():
            file_audit = csv_files.scan_csv(lines, feed, _resolve_today(args)).audit()
            for row in file_audit.sort("file_name").toLocalIterator():
                print(_format_row(row))
                statuses.add(row.status)
    return SUCCESS if statuses == {csv_files.FILE_STATUS_OK} else FAILURE


def load_weekly(spark: SparkSession, args: Namespace) -> int:
    """Load weekly capacity CSV files."""
    counts = loading.load_weekly_files(
        Store(spark, args.store), args.files, _resolve_today(args)
    )
    return _report_counts([counts])


def load_quality(spark: SparkSession, args: Namespace) -> int:
    """Load the CSV files of one quality release."""
    release_dates = dict.fromkeys(args.files, args.release_date)
    counts = loading.load_quality_files(
        Store(spark, args.store), release_dates, _resolve_today(args)
    )
    return _report_counts([counts])


def list_weeks(spark: SparkSession, args: Namespace) -> int:
    """List the loaded weeks, newest first."""
    for week in sorted(Store(spark, args.store).logistics.dates(), reverse=True):
        print(week)
    return SUCCESS


def list_loads(spark: SparkSession, args: Namespace) -> int:
    """List the rows read, rejected and inserted by each load and streaming micro-batch."""
    for feed in FEEDS:
        loads = Store(spark, args.store).history(feed).read().drop("digest")
        for load in loads.sort("load_no").toLocalIterator():
            print(f"{feed.name}: {_format_row(load)}")
    return SUCCESS


def list_files(spark: SparkSession, args: Namespace) -> int:
    """List the load result of each input CSV file, including rejected files."""
    entries = Store(spark, args.store).journal.read().drop("digest")
    for entry in entries.sort("file_name", "path").toLocalIterator():
        print(_format_row(entry))
    return SUCCESS


def withdraw(spark: SparkSession, args: Namespace) -> int:
    """Roll back the deliveries received on the given days. Requires a store with a ledger."""
    with staging(spark):
        withdrawing.withdraw(Store(spark, args.store), args.days)
    return SUCCESS


def resubmit_rejected(spark: SparkSession, args: Namespace) -> int:
    """Repair and revalidate quarantined rows, and load those that now pass."""
    with staging(spark):
        outcomes = resubmit(Store(spark, args.store), _resolve_today(args))
        for feed, outcome, row_count in sorted(
            outcomes.groupBy("feed", "outcome").count().collect()
        ):
            print(f"{feed}: {row_count} {outcome}")
    return SUCCESS


def publish_dashboard(spark: SparkSession, args: Namespace) -> int:
    """Publish the seven reports for a week and show their first rows."""
    week = dashboard.publish_dashboard(Store(spark, args.store), args.output, args.week)
    return _show_dashboard(spark, args, week)


def run_all(spark: SparkSession, args: Namespace) -> int:
    """Create the tables, load files from both feeds, verify the store and publish the reports."""
    result = application.run_pipeline_from_files(
        spark,
        args.weekly,
        _parse_release_dates(args),
        args.store,
        args.output,
        _resolve_today(args),
    )
    return max(_report_counts(result.counts), _show_dashboard(spark, args, result.week))


def audit(spark: SparkSession, args: Namespace) -> int:
    """Check the stored tables' keys, referential integrity and value constraints."""
    results = audit_tables(
        **Store(spark, args.store).snapshot(), today=_resolve_today(args)
    ).collect()
    for row in results:
        print(
            f"{row.table_name}.{row.rule_name}: {row.violations} of {row.rows_checked} rows"
        )
    return SUCCESS if all(row.passed for row in results) else FAILURE


def refresh_summary(spark: SparkSession, args: Namespace) -> int:
    """Refresh the summary table aggregated by week and state."""
    summaries.refresh_state_summary(Store(spark, args.store), args.rebuild)
    return SUCCESS


def export(spark: SparkSession, args: Namespace) -> int:
    """Export the denormalized table of weekly records for analysts."""
    exports.export_hospital_weeks(
        **Store(spark, args.store).snapshot(), output=args.output
    )
    return SUCCESS


def compact(spark: SparkSession, args: Namespace) -> int:
    """Compact the small files left by incremental loads, and list directories no longer in use."""
    for table in Store(spark, args.store).tables():
        table.compact()
        for folder in table.unused_folders():
            print(folder)
    return SUCCESS


def watch(spark: SparkSession, args: Namespace) -> int:
    """Load a feed's Parquet files as they arrive in a landing directory."""
    feed = next(feed for feed in FEEDS if feed.name == args.feed)
    runner = StreamRunner(args.progress, args.every)
    loading.log.setLevel(logging.INFO)
    start_loader(
        Store(spark, args.store), feed, args.landing, runner, args.today
    ).awaitTermination()
    return SUCCESS


def watch_files(spark: SparkSession, args: Namespace) -> int:
    """Load CSV files as they arrive in a directory's weekly/ and quality/release_date=DATE/."""
    store = Store(spark, args.store)
    runner = StreamRunner(args.progress, args.every)
    loading.log.setLevel(logging.INFO)
    start_file_loader(store, args.landing, runner, args.today).awaitTermination()
    return SUCCESS


def run_query(spark: SparkSession, args: Namespace) -> int:
    """Run a built-in query on a data directory."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
    return SUCCESS


def build_parser() -> ArgumentParser:
    store_opts, today_opts, file_opts, report_opts = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    store_opts.add_argument("store", help="the folder that holds the tables")
    today_opts.add_argument(
        "--today", type=date.fromisoformat, help="later dates are in the future"
    )
    file_opts.add_argument("--weekly", nargs="+", default=[], metavar="PATH")
    file_opts.add_argument(
        "--quality", nargs=2, action="append", default=[], metavar=("DATE", "PATH")
    )
    report_opts.add_argument(
        "output", help="the folder in which the reports are published"
    )
    report_opts.add_argument(
        "--show", type=int, default=20, help="rows to print of each report"
    )

    parser = ArgumentParser(
        "carelake", description="Hospital capacity and quality data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., int], *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    subparser = add_command("create-tables", set_up, store_opts)
    subparser.add_argument(
        "--reset", action="store_true", help="empty the tables that exist"
    )
    subparser.add_argument(
        "--ledger", action="store_true", help="let later loads be withdrawn"
    )

    add_command("check-files", check_files, file_opts, today_opts)

    subparser = add_command("load-weekly", load_weekly, store_opts, today_opts)
    subparser.add_argument("files", nargs="+", help="files, folders or patterns")

    subparser = add_command("load-quality", load_quality, store_opts, today_opts)
    subparser.add_argument("release_date", help="year-month-day")
    subparser.add_argument("files", nargs="+", help="files, folders or patterns")

    add_command("weeks", list_weeks, store_opts)

    add_command("loads", list_loads, store_opts)

    add_command("journal", list_files, store_opts)

    subparser = add_command("withdraw", withdraw, store_opts)
    subparser.add_argument(
        "days", nargs="+", type=date.fromisoformat, help="days of receipt"
    )

    add_command("resubmit", resubmit_rejected, store_opts, today_opts)

    subparser = add_command("dashboard", publish_dashboard, store_opts, report_opts)
    subparser.add_argument(
        "--week", type=date.fromisoformat, help="by default the newest"
    )

    add_command("run", run_all, store_opts, report_opts, file_opts, today_opts)

    add_command("audit", audit, store_opts, today_opts)

    subparser = add_command("refresh-summary", refresh_summary, store_opts)
    subparser.add_argument(
        "--rebuild", action="store_true", help="summarise all weeks again"
    )

    add_command("export", export, store_opts).add_argument(
        "output", help="the folder of the export"
    )

    add_command("compact", compact, store_opts)

    watch_parser = add_command("watch", watch, store_opts, today_opts)
    watch_parser.add_argument("feed", choices=[feed.name for feed in FEEDS])
    for subparser in (
        watch_parser,
        add_command("watch-files", watch_files, store_opts, today_opts),
    ):
        subparser.add_argument("landing", help="the folder in which deliveries appear")
        subparser.add_argument(
            "progress", help="the folder in which the stream saves its progress"
        )
        subparser.add_argument(
            "--every", help="such as '10 minutes'; by default, stop when caught up"
        )

    subparser = add_command("query", run_query)
    subparser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    subparser.add_argument(
        "data_dir", help="a folder with a <table>.parquet for each table read"
    )
    subparser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command on the session configured by `spark-submit`, falling back to a local one."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "weekly" in args and not (args.weekly or args.quality):
        parser.error("name files with --weekly, --quality or both")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = session_builder().getOrCreate()
    try:
        return args.run(spark, args)
    except _USER_ERRORS as exc:
        print(f"carelake: {exc}", file=sys.stderr)
        return FAILURE


def _resolve_today(args: Namespace) -> date:
    return args.today or date.today()


def _parse_release_dates(args: Namespace) -> dict[str, str]:
    return resolve_release_dates(
        (path, release_date) for release_date, path in args.quality
    )


def _format_row(row: Row) -> str:
    return ", ".join(f"{name}={value}" for name, value in row.asDict().items())


def _report_counts(load_counts: Sequence[loading.LoadCounts]) -> int:
    """Print the load counts and return an exit code.

    Rejected rows are routine, but a rejected file needs manual attention and returns FAILURE.
    """
    for counts in load_counts:
        print(counts)
    return FAILURE if any(counts.refused_files for counts in load_counts) else SUCCESS


def _show_dashboard(spark: SparkSession, args: Namespace, week: date | None) -> int:
    if week is None:
        raise dashboard.WeekNotLoadedError("no weekly records are loaded yet")
    for name, report in dashboard.read_dashboard(spark, args.output, week).items():
        print(f"{name} for {week}")
        report.show(args.show, truncate=60)
    return SUCCESS
