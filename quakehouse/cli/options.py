"""Shared CLI option groups and helpers that consume their parsed arguments."""

from argparse import Namespace
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quakehouse.functions.status import (
    DEFAULT_FRESHNESS_THRESHOLDS,
    FreshnessThresholds,
)
from quakehouse.plans.refresh import RunOptions
from quakehouse.quality.assertions import sql_assertion
from quakehouse.quality.own_checks import CustomChecks, read_queries
from quakehouse.schemas import CHECK_RULES
from quakehouse.sources import snapshots
from quakehouse.streaming.landing import read_landing_stream

Options = list[tuple[str, dict]]


def option(flag: str, help_text: str, **kwargs) -> Options:
    """Define a group containing one option. Combine groups with ``+``."""
    return [(flag, {"help": help_text, **kwargs})]


def path(flag: str, help_text: str) -> Options:
    """Define a required path option."""
    return option(flag, help_text, required=True, metavar="PATH")


def boolean_flag(flag: str, help_text: str) -> Options:
    """Define a boolean flag that takes no value."""
    return option(flag, help_text, action="store_true")


WAREHOUSE = path("--warehouse", "root folder of the warehouse")
SNAPSHOTS = path("--snapshots", "the snapshot folder")
ARCHIVE = path("--archive", "the Parquet archive of snapshots")
FEEDS = path("--feeds", "Parquet table of the registered feeds")
STATE = path("--state", "folder for the view's tables and checkpoint")

FORMAT = option(
    "--format", "format of the input", choices=("parquet", "json"), default="parquet"
)
INPUT = path("--input", "the landed files") + FORMAT
STREAM = INPUT + option("--files-per-batch", "most files in one batch", type=int)

DATES = [
    *option("--from", "first date", dest="first", type=date.fromisoformat),
    *option("--to", "last date, inclusive", dest="last", type=date.fromisoformat),
]
SNAPSHOT_FILES = (
    SNAPSHOTS
    + DATES
    + option(
        "--single-feed",
        "feed name for snapshots that lie straight in their date folder",
    )
)

CLOCK = option(
    "--clock", "ISO time to judge by, instead of now", type=datetime.fromisoformat
)
LIMITS = (
    CLOCK
    + option(
        "--warn-hours",
        "lag that warns",
        type=float,
        default=DEFAULT_FRESHNESS_THRESHOLDS.warn_hours,
    )
    + option(
        "--fail-hours",
        "lag that fails",
        type=float,
        default=DEFAULT_FRESHNESS_THRESHOLDS.fail_hours,
    )
)
CHECKS = (
    option(
        "--check-from", "test only events from this date on", type=date.fromisoformat
    )
    + option(
        "--rules", "Parquet table of declared rules, for any layer", metavar="PATH"
    )
    + option(
        "--assertions",
        "folder of .sql queries that must return no rows",
        metavar="PATH",
    )
    + option(
        "--forbid",
        "also fail if any row of the table meets this SQL condition",
        nargs=2,
        metavar=("TABLE", "CONDITION"),
        action="append",
        default=[],
    )
)
REQUIRE_USABLE = boolean_flag(
    "--require-usable",
    "fail if every poll of a batch failed, was broken or was refused",
)
MODELS = (
    LIMITS
    + option("--time-zone", "calendar of the fact table", default="UTC")
    + boolean_flag("--full-refresh", "rebuild every layer from raw")
    + boolean_flag("--merge-late", "let late events and revisions into fact")
)
OUTPUT = [
    *option("--output", "new Parquet folder for the whole result"),
    *option("--rows", "rows to print if there is no --output", type=int, default=100),
]


def read_input(spark: SparkSession, args: Namespace, schema: str) -> DataFrame:
    """Read the table specified by the ``INPUT`` options."""
    return spark.read.schema(schema).load(args.input, args.format, mode="FAILFAST")


def read_stream(spark: SparkSession, args: Namespace, schema: str) -> DataFrame:
    """Read the stream specified by the ``STREAM`` options."""
    return read_landing_stream(
        spark, args.input, schema, args.format, args.files_per_batch
    )


def snapshot_files(
    spark: SparkSession, args: Namespace, paths_only: bool = False
) -> DataFrame:
    """Read or list the files specified by the ``SNAPSHOT_FILES`` options."""
    reader = snapshots.list_folder if paths_only else snapshots.read_folder
    files = reader(spark, args.snapshots, dates(args))
    return (
        snapshots.as_single_feed(files, args.single_feed) if args.single_feed else files
    )


def dates(args: Namespace) -> snapshots.DateRange:
    """Build a date range from the ``DATES`` options."""
    return snapshots.DateRange(args.first, args.last)


def limits(args: Namespace) -> FreshnessThresholds:
    """Build freshness thresholds from the ``LIMITS`` options."""
    return FreshnessThresholds(args.warn_hours, args.fail_hours)


def own_checks(spark: SparkSession, args: Namespace) -> CustomChecks:
    """Load the custom checks specified by the ``CHECKS`` options."""
    assertions_by_table = {}
    for table, predicate in args.forbid:
        assertions_by_table.setdefault(table, []).append(sql_assertion(predicate))
    reader = spark.read.schema(f"{CHECK_RULES}, layer STRING")
    return CustomChecks(
        rules=reader.parquet(args.rules) if args.rules else None,
        queries=read_queries(spark, args.assertions) if args.assertions else {},
        assertions=assertions_by_table,
    )


def model_options(args: Namespace) -> RunOptions:
    """Build run options from ``MODELS``."""
    return RunOptions(
        args.clock, limits(args), args.time_zone, args.full_refresh, args.merge_late
    )


def run_options(spark: SparkSession, args: Namespace) -> RunOptions:
    """Build run options from ``MODELS``, ``CHECKS`` and, where supported, ``REQUIRE_USABLE``."""
    return replace(
        model_options(args),
        check_from=args.check_from,
        own_checks=own_checks(spark, args),
        require_usable=getattr(args, "require_usable", False),
    )


def output_result(result: DataFrame, args: Namespace) -> None:
    """Write a result to Parquet or print it, depending on the ``OUTPUT`` options."""
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
