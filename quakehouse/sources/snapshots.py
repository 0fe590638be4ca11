"""Read and write snapshots: the latest valid poll per feed and day, retained for replay.

A snapshot is stored at ``ingestion_date=YYYY-MM-DD/<feed folder>/earthquakes.json`` as one JSON
envelope with ``ingestion_time``, ``source_url``, ``record_count`` and ``records``. Jobs work on a
DataFrame of ``file_path`` and ``file_text``, read from either a folder or a table.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.functions.documents import (
    JSON_OUTPUT,
    RECORDS_TYPE,
    contains_only_objects,
    parse_object,
    record_accepted,
)
from quakehouse.functions.parsing import DATE_PATTERN, parse_time
from quakehouse.functions.times import utc_date
from quakehouse.operators.frames import latest_by
from quakehouse.operators.reuse import with_pushdown_barrier
from quakehouse.sources.files import list_files, read_files, write_files
from quakehouse.sources.polls import (
    POLL_ORDER,
    is_valid_response,
    explode_records,
    records_json,
)
from quakehouse.storage import Folder

DATE_PREFIX = "ingestion_date="
FILE_NAME = "earthquakes.json"

# File states, in evaluation order.
STRAY, UNREADABLE, REFUSED, LOADABLE = STATES = (
    "stray",
    "unreadable",
    "refused",
    "loadable",
)

_SNAPSHOT_PATH_PATTERN = rf"\A{DATE_PREFIX}({DATE_PATTERN})/[^/]+/\Q{FILE_NAME}\E\z"
_ENVELOPE_FIELDS = f"ingestion_time: STRING, source_url: STRING, record_count: VARIANT, records: {RECORDS_TYPE}"


@dataclass(frozen=True)
class DateRange:
    """Partition dates from ``first`` to ``last``, inclusive. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def admits_folder(self, name: str) -> bool:
        """Check whether a top-level entry of the snapshot folder should be scanned."""
        low, high = self._path_bounds()
        return self == ALL_DATES or low <= name < high

    def admits_path(self, path: Column) -> Column:
        """Build the equivalent column filter, as a string range that allows Parquet pushdown."""
        low, high = self._path_bounds()
        return F.lit(True) if self == ALL_DATES else (path >= low) & (path < high)

    def _path_bounds(self) -> tuple[str, str]:
        return (
            f"{DATE_PREFIX}{self.first or date.min}",
            f"{DATE_PREFIX}{self.last or date.max}~",
        )


ALL_DATES = DateRange()


def list_folder(
    spark: SparkSession, folder: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """List the ``file_path`` of each file in a date range without opening any files."""
    return list_files(spark, folder, dates.admits_folder)


def read_folder(
    spark: SparkSession, folder: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Read ``file_path`` and ``file_text`` for a date range. A missing folder yields no rows."""
    return read_files(list_folder(spark, folder, dates), folder)


def as_single_feed(files: DataFrame, feed_folder: str) -> DataFrame:
    """Insert ``feed_folder`` into the paths of snapshots stored directly in a date partition."""
    is_flat_path = F.col("file_path").rlike(rf"\A{DATE_PREFIX}[^/]+/\Q{FILE_NAME}\E\z")
    nested_path = F.replace("file_path", F.lit("/"), F.lit(f"/{feed_folder}/"))
    return files.withColumn(
        "file_path", F.when(is_flat_path, nested_path).otherwise(F.col("file_path"))
    )


def snapshot_date(path: Column | str) -> Column:
    """Extract the partition date from a snapshot path; null for any other file."""
    return F.regexp_extract(path, _SNAPSHOT_PATH_PATTERN, 1).try_cast("date")


def snapshot_path(feed_id: Column | str, polled_at: Column | str) -> Column:
    """Build the relative snapshot path for a poll."""
    day = utc_date(polled_at).cast("string")
    return F.concat(
        F.lit(DATE_PREFIX), day, F.lit("/feed_id="), feed_id, F.lit(f"/{FILE_NAME}")
    )


def get_last_poll_per_day(polls: DataFrame, *kept: str) -> DataFrame:
    """Return the latest valid poll per feed and UTC day, which becomes the snapshot."""
    valid_polls = polls.where(is_valid_response()).select(
        "feed_id", utc_date("polled_at").alias("ingestion_date"), *POLL_ORDER, *kept
    )
    return latest_by(valid_polls, ["feed_id", "ingestion_date"], POLL_ORDER)


def write_snapshots(polls: DataFrame, folder: str) -> int:
    """Write snapshots of parsed polls without validating records, and return the number written.

    Each overwrites the existing snapshot for its feed and day, unless that came from a later poll.
    """
    latest_polls = get_last_poll_per_day(
        polls.withColumn("record_count", F.size("records")),
        "source_url",
        "record_count",
        "response_body",
    )
    header = F.struct(
        F.col("polled_at").alias("ingestion_time"), "source_url", "record_count"
    )
    json_prefix = F.regexp_replace(F.to_json(header, JSON_OUTPUT), r"\}\z", "")
    envelopes = latest_polls.select(
        snapshot_path("feed_id", "polled_at").alias("file_path"),
        "polled_at",
        F.concat(json_prefix, F.lit(',"records":'), records_json(), F.lit("}")).alias(
            "new_text"
        ),
    )
    if Folder(polls.sparkSession, folder).names():
        existing_is_newer = F.col("records").isNotNull() & F.expr(
            "ingestion_time > polled_at"
        )
        with_existing = parse_envelopes(read_files(envelopes, folder))
        envelopes = with_existing.where(~existing_is_newer)
    return write_files(envelopes.withColumnRenamed("new_text", "file_text"), folder)


def parse_envelopes(files: DataFrame, dates: DateRange = ALL_DATES) -> DataFrame:
    """Return one row per file in the date range, with its partition date and envelope fields.

    ``ingestion_date`` is null for non-snapshot files, and ``records`` is null unless the file is a
    readable snapshot. Non-snapshot files and files outside the range are never parsed.
    """
    dated_files = files.where(dates.admits_path(F.col("file_path"))).withColumn(
        "ingestion_date", snapshot_date("file_path")
    )
    is_snapshot = F.col("ingestion_date").isNotNull()
    parsed = dated_files.withColumn(
        "_envelope",
        F.when(is_snapshot, parse_object(F.col("file_text"), _ENVELOPE_FIELDS)),
    )
    envelope = F.col("_envelope")
    ingestion_time = parse_time(envelope["ingestion_time"])
    count = envelope["record_count"]
    is_readable = ingestion_time.isNotNull() & contains_only_objects(
        envelope["records"]
    )
    return with_pushdown_barrier(
        parsed,
        ingestion_time=ingestion_time,
        source_url=envelope["source_url"],
        record_count=F.when(
            F.schema_of_variant(count) == "BIGINT", count.try_cast("bigint")
        ),
        records=F.when(is_readable, envelope["records"]),
    ).drop("file_text", "_envelope")


def with_state(envelopes: DataFrame) -> DataFrame:
    """Add ``bad_records`` and ``state``. A snapshot with any invalid record is ``refused``."""
    invalid_count = F.array_size(
        F.filter("records", lambda record: ~record_accepted(record))
    )
    state = (
        F.when(F.col("ingestion_date").isNull(), STRAY)
        .when(F.col("bad_records").isNull(), UNREADABLE)
        .when(F.col("bad_records") > 0, REFUSED)
        .otherwise(LOADABLE)
    )
    return with_pushdown_barrier(envelopes, bad_records=invalid_count).withColumn(
        "state", state
    )


def extract_snapshot_records(envelopes: DataFrame) -> DataFrame:
    """Extract unvalidated text records from readable snapshots, with lineage columns."""
    source_file = F.col("file_path").alias("source_file")
    records = explode_records(
        envelopes, source_file, "ingestion_date", "ingestion_time"
    )
    key_cols = ["source_file", "record_pos"]
    return records.select(
        *key_cols, *[name for name in records.columns if name not in key_cols]
    )


def unreadable(envelopes: DataFrame) -> DataFrame:
    """Return the snapshots without a valid envelope from ``parse_envelopes`` output."""
    is_unreadable = F.col("ingestion_date").isNotNull() & F.col("records").isNull()
    return envelopes.where(is_unreadable).select("file_path", "ingestion_date")


def snapshot_problems(classified: DataFrame) -> DataFrame:
    """Return the snapshots in ``with_state`` output that a replay must skip."""
    skipped = classified.where(F.col("state").isin(UNREADABLE, REFUSED))
    return skipped.select("file_path", "ingestion_date", "state", "bad_records")


def manifest(files: DataFrame) -> DataFrame:
    """List every file with its state and its declared and actual record counts."""
    actual_count = F.array_size("records").cast("bigint")
    is_readable = actual_count.isNotNull()
    return with_state(parse_envelopes(files)).select(
        "file_path",
        "state",
        "ingestion_date",
        F.when(is_readable, F.col("record_count")).alias("declared_count"),
        actual_count.alias("actual_count"),
        F.col("bad_records").cast("bigint"),
        F.when(is_readable, actual_count.eqNullSafe(F.col("record_count"))).alias(
            "count_matches"
        ),
    )
