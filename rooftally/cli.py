"""Run housing register jobs from the command line or a scheduler."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

import rooftally.queries
from rooftally.operators.history import snapshots_as_of
from rooftally.operators.ranking import MIN_SQUARE, RANKING_SIZE
from rooftally.plans.backfill import process_day, run_backfill
from rooftally.plans.daily import rank_mart, run_daily
from rooftally.plans.delivery import run_delivery
from rooftally.plans.history import read_history, record_snapshot
from rooftally.plans.ingest import RAW_TABLE, ingest_days, validate_days
from rooftally.plans.load import append_unseen_rows, repair_missing_ids, run_load
from rooftally.plans.maintenance import CURRENT_HOUSES, CurrentHousesTable, compact_mart
from rooftally.plans.summaries import MartSummary
from rooftally.plans.transform import run_transform
from rooftally.plans.unpack import Archives, unpack_days
from rooftally.runtime import persisted
from rooftally.sources.database import DatabaseMart
from rooftally.sources.filesystem import Folder
from rooftally.sources.lake import Lake
from rooftally.sources.mart import CatalogMart, Mart
from rooftally.sources.raw import RAW_ENCODING
from rooftally.sources.staged import read_staged
from rooftally.streaming.deliveries import FilesToMart

Action = Callable[[SparkSession, Namespace], None]

OPTIONS = {
    "--root": dict(required=True, help="the storage root"),
    "--date": dict(
        required=True, type=date.fromisoformat, help="the run date, as YYYY-MM-DD"
    ),
    "--dates": dict(
        nargs="+", type=date.fromisoformat, help="run dates (default: all landed)"
    ),
    "--first": dict(
        type=date.fromisoformat, default=date.min, help="the first run date"
    ),
    "--last": dict(type=date.fromisoformat, default=date.max, help="the last run date"),
    "--encoding": dict(
        default=RAW_ENCODING, help="of delivered files (default: %(default)s)"
    ),
    "--inbox": dict(
        required=True, help="a folder of zip archives that hold one CSV file each"
    ),
    "--mart": dict(
        required=True,
        help="the mart's table: in the database at spark.rooftally.jdbc.url, else in the catalog",
    ),
    "--mart-location": dict(
        help="the folder of a catalog table that is not registered yet"
    ),
    "--unseen": dict(
        action="store_true", help="append only rows that the mart does not hold yet"
    ),
    "--keep": dict(
        type=int, help="print the folders of all but so many versions, for deletion"
    ),
    "--limit": dict(
        type=int, default=RANKING_SIZE, help="places (default: %(default)s)"
    ),
    "--min-square": dict(
        type=float, default=MIN_SQUARE, help="in m² (default: %(default)s)"
    ),
    "--every": dict(help='keep running at an interval such as "5 minutes"'),
    "--tables": dict(required=True, help="the folder of the listing tables"),
    "--output": dict(help="a new folder to write the whole result to, as Parquet"),
    "--show": dict(
        type=int, default=200, help="rows to print per table (default: %(default)s)"
    ),
    "name": dict(help="one of the queries listed below"),
}

# How often the watch command checks for empty files while its stream is running.
SWEEP_INTERVAL_SECONDS = 3600

COMMANDS: dict[Action, Sequence[str]] = {}


def command(*options: str) -> Callable[[Action], Action]:
    """Register a function as a subcommand of the same name, with the given ``OPTIONS``.

    Wrap a normally required option in square brackets to make it optional for this command.
    """

    def register(action: Action) -> Action:
        COMMANDS[action] = options
        return action

    return register


@command("--root", "--date", "--inbox")
def land(spark: SparkSession, args: Namespace) -> None:
    """Extract a day's zip archives into the raw zone; fail if none can be extracted."""
    archives = Archives.in_inbox(Folder(spark, args.inbox), args.date)
    results_df = unpack_days(Lake(spark, args.root), archives, [args.date])
    counts = dict(results_df.groupBy("status").count().orderBy("status").collect())
    print(
        f"Archives of {args.date}:",
        ", ".join(f"{n} {status}" for status, n in counts.items()),
    )
    if "unpacked" not in counts:
        raise SystemExit("no archive could be unpacked")


@command("--root", "--date", "--inbox", "--mart", "--mart-location", "--encoding")
def deliver(spark: SparkSession, args: Namespace) -> None:
    """Extract, transform and load one day's archives, then print the run summary."""
    archives = Archives.in_inbox(Folder(spark, args.inbox), args.date)
    summary_df = run_delivery(
        spark, args.root, args.date, archives, _open_mart(spark, args), args.encoding
    )
    summary_df.show(truncate=False, vertical=True)


@command("--root", "--dates", "--encoding", "--show")
def validate(spark: SparkSession, args: Namespace) -> None:
    """Write the manifest of landed files and print those with validation issues."""
    manifest_df = validate_days(Lake(spark, args.root), args.dates, args.encoding)
    flagged_df = manifest_df.filter(
        "status != 'ok' OR ragged_records > 0 OR copy_of IS NOT NULL"
    )
    flagged_df.orderBy("file_path").show(args.show, truncate=False)


@command("--root", "--date", "--mart", "--mart-location", "--encoding")
def daily(spark: SparkSession, args: Namespace) -> None:
    """Transform and load one day's data, then print the mart's ranking."""
    ranking_df = run_daily(
        spark, args.root, args.date, _open_mart(spark, args), args.encoding
    )
    ranking_df.show(RANKING_SIZE, truncate=False)


@command("--root", "--date", "--encoding", "--show")
def transform(spark: SparkSession, args: Namespace) -> None:
    """Clean and stage one day's data, then write and print its five reports."""
    for name, report_df in run_transform(
        spark, args.root, args.date, args.encoding
    ).items():
        print(name)
        report_df.show(args.show, truncate=False)


@command("--root", "--date", "--mart", "--mart-location", "--unseen")
def load(spark: SparkSession, args: Namespace) -> None:
    """Append one day's staged rows to the mart. Idempotent only with --unseen."""
    if args.unseen:
        lake = Lake(spark, args.root)
        append_unseen_rows(
            lake, read_staged(lake, [args.date]), _open_mart(spark, args), [args.date]
        )
    else:
        run_load(spark, args.root, args.date, _open_mart(spark, args))


@command("--root", "--date", "--mart", "--mart-location")
def recover(spark: SparkSession, args: Namespace) -> None:
    """Recover missing house IDs in one day's staged rows by matching addresses against the mart."""
    lake = Lake(spark, args.root)
    with persisted(read_staged(lake, [args.date])) as staged_df:
        recovery_df = repair_missing_ids(
            lake, staged_df, _open_mart(spark, args).read(), [args.date]
        )
    recovered_count, missing_count = recovery_df.selectExpr(
        "count(recovered_id)", "count(*)"
    ).first()
    print(f"Recovered {recovered_count} of {missing_count} id(s)")


@command("--mart", "--mart-location", "--limit", "--min-square")
def rank(spark: SparkSession, args: Namespace) -> None:
    """Print the mart's top listings by floor area."""
    ranking_df = rank_mart(spark, _open_mart(spark, args), args.limit, args.min_square)
    ranking_df.show(args.limit, truncate=False)


@command("--root", "--dates", "--encoding")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest landed files into the date-partitioned Parquet table that backfills read from."""
    ingested_df = ingest_days(Lake(spark, args.root), args.dates, args.encoding)
    print(f"Ingested {ingested_df.count()} row(s)")


@command("--root", "--first", "--last")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Stage and load ingested data into the date-partitioned mart, resuming any interrupted run."""
    lake = Lake(spark, args.root)
    raw_df = lake.dated_table(RAW_TABLE).read()
    completed_dates = run_backfill(
        lake, raw_df, args.first, args.last, stored_by_day=True
    )
    print(f"Finished {len(completed_dates)} day(s)")


@command("--root", "--date", "--encoding")
def reload(spark: SparkSession, args: Namespace) -> None:
    """Re-ingest and restage a day with late-arriving files, and overwrite its mart partition."""
    lake = Lake(spark, args.root)
    process_day(lake, ingest_days(lake, [args.date], args.encoding), args.date)


@command("--root", "--date", "--keep")
def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert one day's staged rows into the current houses table (one row per house)."""
    lake = Lake(spark, args.root)
    CurrentHousesTable(lake).merge_day(read_staged(lake, [args.date]), args.date)
    if args.keep is not None:
        versions = lake.versioned_table(CURRENT_HOUSES).versions()
        for version in islice(versions, max(args.keep, 1), None):
            print(version.folder.qualified_path)


@command("--root", "--mart", "--mart-location")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Publish a deduplicated copy of the mart, sorted by ID."""
    compacted_df = compact_mart(Lake(spark, args.root), _open_mart(spark, args).read())
    print(f"Kept {compacted_df.count()} distinct row(s)")


@command("--root", "--date")
def history(spark: SparkSession, args: Namespace) -> None:
    """Record a new, late or corrected staged snapshot in the change feed and version history."""
    lake = Lake(spark, args.root)
    with persisted(read_staged(lake, [args.date])) as staged_df:
        print(
            (
                "Recorded"
                if record_snapshot(lake, staged_df, args.date)
                else "Nothing new in"
            ),
            args.date,
        )


@command("--root", "--date", "--output", "--show")
def restore(spark: SparkSession, args: Namespace) -> None:
    """Reconstruct the register as of a given date from the version history."""
    _output_result(
        snapshots_as_of(read_history(Lake(spark, args.root)), [args.date]), args
    )


@command("--root", "--date", "[--mart]", "--mart-location", "--output", "--show")
def summarize(spark: SparkSession, args: Namespace) -> None:
    """Add one day's staged rows to the running regional statistics and output them as of that day.

    The first run with --mart also counts the mart's existing rows, so run it before loading that day.
    """
    lake = Lake(spark, args.root)
    summary = MartSummary(lake)
    if args.mart:
        summary.start_from(_open_mart(spark, args).read())
    summary.add_day(read_staged(lake, [args.date]), args.date)
    report_df = summary.report()
    _output_result(
        report_df.filter(report_df.run_date == args.date).orderBy("region"), args
    )


@command("--root", "--encoding", "--every")
def watch(spark: SparkSession, args: Namespace) -> None:
    """Append each newly landed file to the streaming mart exactly once."""
    job = FilesToMart(Lake(spark, args.root), args.encoding)
    stream = job.start(job.landed_files(), args.every)
    terminated = False
    while not terminated:
        terminated = stream.awaitTermination(SWEEP_INTERVAL_SECONDS)
        job.sweep_empty_files()


@command("name", "--tables", "--output", "--show")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a directory of listing tables."""
    _output_result(get_named_queries()[args.name](spark, args.tables), args)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``rooftally.queries``, keyed by name."""
    module_infos = pkgutil.iter_modules(
        rooftally.queries.__path__, "rooftally.queries."
    )
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: query_fn
        for module in modules
        if not module.__name__.endswith("_sql")
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Master, storage credentials and database settings come from the Spark config."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.action is query and args.name not in get_named_queries():
        parser.error(f"there is no query {args.name!r}; see 'rooftally query --help'")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rooftally").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"rooftally {args.action.__name__}")
    args.action(builder.config("spark.ui.enabled", args.ui).getOrCreate(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rooftally", description=__doc__)
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page during the run"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    queries_help = "queries:" + "".join(
        f"\n  {name}\n      {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in get_named_queries().items()
    )
    for action, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            action.__name__,
            help=action.__doc__.splitlines()[0],
            description=action.__doc__,
            epilog=queries_help if action is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(action=action)
        for option in options:
            name = option.strip("[]")
            overrides = {} if name == option else {"required": False}
            subparser.add_argument(name, **OPTIONS[name] | overrides)
    return parser


def _open_mart(spark: SparkSession, args: Namespace) -> Mart:
    if database_mart := DatabaseMart.from_settings(spark, args.mart):
        return database_mart
    if not args.mart_location:
        return CatalogMart(spark, args.mart)
    mart = CatalogMart(
        spark, args.mart, Folder(spark, args.mart_location).qualified_path
    )
    mart.create_if_absent()
    return mart


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output, mode="errorifexists")
    else:
        result_df.show(args.show, truncate=80)
