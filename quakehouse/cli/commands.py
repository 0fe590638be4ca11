"""CLI commands. A command returns ``False`` to signal failure."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from quakehouse import schemas
from quakehouse.cli import options as opt
from quakehouse.models.summary import compute_ingestion_freshness, build_status_report
from quakehouse.monitoring.lineage import audit_lineage
from quakehouse.plans import backfill, ingest, refresh, runs
from quakehouse.plans.catch_up import Backfill, catch_up
from quakehouse.plans.warehouse import Warehouse
from quakehouse.reports import FACT_ANALYSES, discover_dataset_queries
from quakehouse.sources import archives, extracts, snapshots
from quakehouse.sources.table import Table
from quakehouse.streaming import events, feeds, seismicity
from quakehouse.streaming.ingest import ingest_stream

COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], bool | None], opt.Options]
] = {}

# Maps each streaming view to its job and input schema.
_VIEWS = {
    "latest-state": (events.track_latest_state, schemas.FEED_RECORDS),
    "hourly-counts": (events.track_hourly_counts, schemas.FEED_RECORDS),
    "major-alerts": (events.raise_major_alerts, schemas.FEED_RECORDS),
    "late-events": (feeds.divert_late_events, schemas.FEED_RECORDS),
    "sliding-quality": (feeds.track_sliding_quality, schemas.FEED_RECORDS),
    "sessions": (seismicity.track_sessions, schemas.RAW_EVENTS),
    "aftershocks": (seismicity.watch_aftershocks, schemas.RAW_EVENTS),
}


def _register_command(name: str, *groups: opt.Options):
    """Register a function as a command. Its docstring becomes the help text."""

    def register(function):
        COMMANDS[name] = function, [option for group in groups for option in group]
        return function

    return register


@_register_command(
    "run",
    opt.WAREHOUSE,
    opt.INPUT,
    opt.SNAPSHOTS,
    opt.MODELS,
    opt.CHECKS,
    opt.REQUIRE_USABLE,
)
def _run(spark: SparkSession, args: Namespace) -> bool:
    """Ingest polls, run the models and data quality checks, and apply the quality gate."""
    warehouse = Warehouse(spark, args.warehouse)
    options = opt.run_options(spark, args)
    polls = opt.read_input(spark, args, schemas.FEED_POLLS)
    return runs.run_scheduled_job(warehouse, polls, args.snapshots, options).passed


@_register_command(
    "stream",
    opt.WAREHOUSE,
    opt.STREAM,
    opt.SNAPSHOTS,
    opt.MODELS,
    opt.CHECKS,
    opt.REQUIRE_USABLE,
)
def _stream(spark: SparkSession, args: Namespace) -> bool:
    """Run the pipeline incrementally on files that have landed since the last run."""
    warehouse = Warehouse(spark, args.warehouse)
    options = opt.run_options(spark, args)
    polls = opt.read_stream(spark, args, schemas.FEED_POLLS)
    return ingest_stream(warehouse, polls, args.snapshots, options).passed


@_register_command(
    "ingest", opt.WAREHOUSE, opt.INPUT, opt.SNAPSHOTS, opt.REQUIRE_USABLE
)
def _ingest(spark: SparkSession, args: Namespace) -> bool:
    """Snapshot, validate and load landed polls into the raw table."""
    polls = opt.read_input(spark, args, schemas.FEED_POLLS)
    report = ingest.ingest_polls(
        Warehouse(spark, args.warehouse), polls, args.snapshots
    )
    return report.passed or not args.require_usable


@_register_command(
    "catch-up",
    opt.WAREHOUSE,
    opt.INPUT,
    opt.option(
        "--at", "the run times", nargs="+", required=True, type=datetime.fromisoformat
    ),
    opt.option(
        "--snapshots", "a snapshot folder to replay between two runs", metavar="PATH"
    ),
    opt.DATES,
    opt.option(
        "--backfill-after", "the run that the replay follows", type=int, default=0
    ),
    opt.OUTPUT,
)
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Process a backlog of flat archived records in successive runs, logging each. Resumable."""
    records = opt.read_input(spark, args, schemas.FEED_RECORDS)
    replay = None
    if args.snapshots:
        files = snapshots.read_folder(spark, args.snapshots, opt.dates(args))
        replay = Backfill(files, opt.dates(args), args.backfill_after)
    run_log = catch_up(Warehouse(spark, args.warehouse), records, args.at, replay)
    opt.output_result(run_log.orderBy("run_no"), args)


@_register_command("load", opt.WAREHOUSE, opt.INPUT)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Merge flat archived records into the raw table and quarantine rejected records."""
    warehouse = Warehouse(spark, args.warehouse)
    records = opt.read_input(spark, args, schemas.FEED_RECORDS)
    ingest.quarantine_rejected_records(warehouse, records)
    ingest.load_records(warehouse, records)


@_register_command(
    "adopt",
    opt.WAREHOUSE,
    opt.path("--raw", "the existing raw table"),
    opt.boolean_flag(
        "--trust-keys", "its keys were made by the same rule as the loader's"
    ),
)
def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from an existing raw Parquet table."""
    Warehouse(spark, args.warehouse).adopt_raw(args.raw, args.trust_keys)


@_register_command("models", opt.WAREHOUSE, opt.MODELS)
def _models(spark: SparkSession, args: Namespace) -> None:
    """Refresh the staging, fact and summary tables from the raw table."""
    refresh.run_models(Warehouse(spark, args.warehouse), opt.model_options(args))


@_register_command("check", opt.WAREHOUSE, opt.CLOCK, opt.CHECKS, opt.OUTPUT)
def _check(spark: SparkSession, args: Namespace) -> bool:
    """Validate the stored layers. Fails if any assertion or rule fails or cannot be evaluated."""
    warehouse = Warehouse(spark, args.warehouse)
    custom_checks = opt.own_checks(spark, args)
    failed = runs.run_checks(warehouse, args.clock, custom_checks, args.check_from)
    opt.output_result(runs.read_check_outcomes(warehouse, custom_checks), args)
    return not failed


@_register_command("lineage", opt.WAREHOUSE, opt.SNAPSHOT_FILES, opt.OUTPUT)
def _lineage(spark: SparkSession, args: Namespace) -> None:
    """Report whether each stored event matches its snapshot and would be restored by a rebuild."""
    raw = Warehouse(spark, args.warehouse).raw.read()
    opt.output_result(audit_lineage(raw, opt.snapshot_files(spark, args)), args)


@_register_command("status", opt.WAREHOUSE)
def _status(spark: SparkSession, args: Namespace) -> bool:
    """Show the stored health summary. Fails on FAILED; a WARNING passes."""
    report = build_status_report(Warehouse(spark, args.warehouse).summary.read())
    report.show(truncate=False, vertical=True)
    return report.first()["passed"]


@_register_command("freshness", opt.WAREHOUSE, opt.LIMITS)
def _freshness(spark: SparkSession, args: Namespace) -> bool:
    """Show the time since the raw table last received data. Fails above the failure threshold."""
    raw = Warehouse(spark, args.warehouse).raw.read()
    result = compute_ingestion_freshness(raw, args.clock, opt.limits(args)).first()
    print(result)
    return result["status"] != "error"


@_register_command(
    "backfill",
    opt.WAREHOUSE,
    opt.SNAPSHOT_FILES,
    opt.boolean_flag("--dry-run", "only list the snapshots"),
    opt.OUTPUT,
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Replay a date range of snapshots into the raw table, oldest first."""
    files = opt.snapshot_files(spark, args, paths_only=args.dry_run)
    if args.dry_run:
        opt.output_result(backfill.dry_run(files).orderBy("replay_order"), args)
    else:
        backfill.replay(Warehouse(spark, args.warehouse), files)


@_register_command("rebuild", opt.WAREHOUSE, opt.SNAPSHOT_FILES, opt.MODELS, opt.CHECKS)
def _rebuild(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild a warehouse from the snapshot folder alone and run the data quality checks."""
    warehouse = Warehouse(spark, args.warehouse)
    options = opt.run_options(spark, args)
    return runs.rebuild(warehouse, opt.snapshot_files(spark, args), options).passed


@_register_command("manifest", opt.SNAPSHOT_FILES, opt.OUTPUT)
def _manifest(spark: SparkSession, args: Namespace) -> None:
    """List the snapshot files, their record counts and whether they can be loaded."""
    opt.output_result(
        snapshots.manifest(opt.snapshot_files(spark, args)).orderBy("file_path"), args
    )


@_register_command("compact", opt.SNAPSHOT_FILES, opt.ARCHIVE)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Copy JSON snapshots into a compact Parquet archive."""
    archives.SnapshotArchive(spark, args.archive).compact(
        opt.snapshot_files(spark, args)
    )


@_register_command("restore", opt.WAREHOUSE, opt.ARCHIVE, opt.DATES)
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Replay a date range from the Parquet archive into the raw table."""
    envelopes = archives.SnapshotArchive(spark, args.archive).envelopes(opt.dates(args))
    backfill.replay_envelopes(Warehouse(spark, args.warehouse), envelopes)


@_register_command(
    "pack", opt.INPUT, opt.FEEDS, opt.path("--history", "the folder of envelopes")
)
def _pack(spark: SparkSession, args: Namespace) -> None:
    """Write flat archived records to an append-only history, one envelope per poll."""
    records = opt.read_input(spark, args, schemas.FEED_RECORDS)
    sources = spark.read.schema(schemas.FEED_SOURCES).parquet(args.feeds)
    archives.append_history(archives.pack_envelopes(records, sources), args.history)


@_register_command(
    "extract",
    opt.option(
        "kind", "what the input holds", choices=("polls", "snapshots", "records")
    ),
    opt.INPUT,
    opt.path("--skipped", "table for what could not be read"),
    opt.OUTPUT,
)
def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract records without loading them, and log any skipped input."""
    skipped_table = Table(spark, args.skipped)
    if args.kind == "polls":
        records = extracts.extract_from_polls(
            opt.read_input(spark, args, schemas.FEED_POLLS), skipped_table
        )
    elif args.kind == "snapshots":
        records = extracts.extract_from_snapshots(
            snapshots.read_folder(spark, args.input), skipped_table
        )
    else:
        records = extracts.extract_from_archive(
            opt.read_input(spark, args, schemas.FEED_RECORDS), skipped_table
        )
    opt.output_result(records, args)


@_register_command(
    "view",
    opt.option("view", "which view", choices=_VIEWS),
    opt.STREAM,
    opt.STATE,
    opt.OUTPUT,
)
def _view(spark: SparkSession, args: Namespace) -> None:
    """Update a streaming view with newly landed files."""
    job, schema = _VIEWS[args.view]
    opt.output_result(
        job(opt.read_stream(spark, args, schema), args.state).read(), args
    )


@_register_command("board", opt.STREAM, opt.STATE, opt.FEEDS, opt.LIMITS, opt.OUTPUT)
def _board(spark: SparkSession, args: Namespace) -> None:
    """Update the feed freshness table with newly landed polls."""
    polls = opt.read_stream(spark, args, schemas.FEED_POLLS)
    sources = spark.read.schema(schemas.FEED_SOURCES).parquet(args.feeds)
    freshness_table = feeds.track_feed_freshness(
        polls, args.state, sources, args.clock, opt.limits(args)
    )
    opt.output_result(freshness_table.read(), args)


@_register_command(
    "sql", opt.WAREHOUSE, opt.option("statement", "the query"), opt.OUTPUT
)
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on the warehouse tables, registered as views named raw, staging, fact, etc."""
    Warehouse(spark, args.warehouse).register_views()
    opt.output_result(spark.sql(args.statement), args)


@_register_command(
    "analyze",
    opt.option("name", "one of: %(choices)s", choices=FACT_ANALYSES, metavar="NAME"),
    opt.WAREHOUSE,
    opt.DATES,
    opt.OUTPUT,
)
def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Run a named analysis on the fact table, optionally filtered to a date range."""
    fact = Warehouse(spark, args.warehouse).fact.read(args.first, args.last)
    opt.output_result(FACT_ANALYSES[args.name](fact), args)


@_register_command(
    "report",
    opt.option(
        "name",
        "one of: %(choices)s",
        choices=discover_dataset_queries(),
        metavar="NAME",
    ),
    opt.path("--dataset", "folder of input tables"),
    opt.CLOCK,
    opt.OUTPUT,
)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a dataset folder."""
    query = discover_dataset_queries()[args.name]
    clock_kwargs = (
        {"clock": args.clock} if "clock" in inspect.signature(query).parameters else {}
    )
    opt.output_result(query(spark, args.dataset, **clock_kwargs), args)


@_register_command("consolidate", opt.WAREHOUSE)
def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files produced by frequent runs. Use between pipeline runs."""
    for table in Warehouse(spark, args.warehouse).tables().values():
        table.consolidate()


@_register_command("superseded", opt.WAREHOUSE)
def _superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the data folders no longer referenced by any table. Nothing is deleted."""
    for table in Warehouse(spark, args.warehouse).tables().values():
        for folder in table.superseded_folders():
            print(folder)
