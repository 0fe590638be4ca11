"""Long-term storage: an append-only envelope history and snapshots compacted to Parquet."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.functions.documents import JSON_OUTPUT
from quakehouse.functions.times import utc_date
from quakehouse.operators.frames import create_local_df
from quakehouse.operators.joins import lookup_join
from quakehouse.operators.reuse import cached
from quakehouse.schemas import RECORD_FIELDS
from quakehouse.sources import snapshots
from quakehouse.sources.extracts import update_file_report
from quakehouse.sources.snapshots import ALL_DATES, DATE_PREFIX, DateRange
from quakehouse.sources.table import Table
from quakehouse.storage import Folder

log = logging.getLogger(__name__)

_DELIVERY_COLUMNS = ["delivery_id", "feed_id", "ingestion_time"]
_HISTORY_SCHEMA = f"""
    delivery_id BIGINT, feed_id BIGINT, ingestion_time TIMESTAMP, source_url STRING,
    record_count BIGINT,
    records ARRAY<STRUCT<{", ".join(f"{field}: STRING" for field in RECORD_FIELDS)}>>,
    ingestion_date DATE
"""


def pack_envelopes(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Group flat records into one envelope per delivery, using the original feed field names.

    Each task deduplicates as it aggregates, so an envelope stays the size of a single response.
    """
    record = F.struct(
        *[F.col(name).alias(field) for field, name in RECORD_FIELDS.items()]
    )
    sorted_records = F.sort_array(
        F.collect_set(F.struct("record_pos", record.alias("record")))
    )
    envelopes = records.groupBy(*_DELIVERY_COLUMNS).agg(
        sorted_records["record"].alias("records")
    )
    urls = sources.select("feed_id", "source_url")
    return lookup_join(envelopes, urls, ["feed_id"], spread_by="delivery_id").select(
        *_DELIVERY_COLUMNS,
        "source_url",
        F.size("records").cast("bigint").alias("record_count"),
        "records",
        utc_date("ingestion_time").alias("ingestion_date"),
    )


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored envelopes. Filters on ``ingestion_date`` use partition pruning."""
    if not any(name.startswith(DATE_PREFIX) for name in Folder(spark, folder).names()):
        return create_local_df(spark, [], _HISTORY_SCHEMA)
    return (
        spark.read.schema(_HISTORY_SCHEMA)
        .options(mode="FAILFAST", **JSON_OUTPUT)
        .json(folder)
    )


def append_history(envelopes: DataFrame, folder: str) -> None:
    """Append envelopes not already stored, as JSON Lines partitioned by ingestion date."""
    join_keys = ["ingestion_date", *_DELIVERY_COLUMNS]
    history = read_history(envelopes.sparkSession, folder)
    if not history.isEmpty():
        days = [
            day for (day,) in envelopes.select("ingestion_date").distinct().collect()
        ]
        existing_keys = history.where(F.col("ingestion_date").isin(days)).select(
            *join_keys
        )
        envelopes = envelopes.join(existing_keys, join_keys, "left_anti")
    writer = envelopes.hint("rebalance", "ingestion_date").write.partitionBy(
        "ingestion_date"
    )
    writer.options(**JSON_OUTPUT).mode("append").json(folder)


class SnapshotArchive:
    """Parquet archive of readable snapshots, stored in the schema used for replay."""

    def __init__(self, spark: SparkSession, location: str):
        self.snapshots = Table(spark, f"{location}/snapshots", "ingestion_date")
        self.unreadable = Table(spark, f"{location}/unreadable")

    def compact(self, files: DataFrame, dates: DateRange = ALL_DATES) -> int:
        """Upsert the snapshots in a date range and return the number of unreadable ones.

        Unreadable snapshots are recorded in ``unreadable``. Re-archiving a snapshot overwrites it.
        """
        with cached(snapshots.parse_envelopes(files, dates)) as envelopes:
            readable = envelopes.where(F.col("records").isNotNull())
            self.snapshots.upsert(readable, ["ingestion_date", "file_path"])
            skipped = snapshots.unreadable(envelopes)
            update_file_report(self.unreadable, envelopes, skipped)
            if count := skipped.count():
                log.warning(
                    "%d snapshots are unreadable, see %s",
                    count,
                    self.unreadable.location,
                )
        return count

    def envelopes(self, dates: DateRange = ALL_DATES) -> DataFrame:
        """Read the archived snapshots in a date range."""
        return self.snapshots.read(dates.first, dates.last)

    def totals_by_date(self) -> DataFrame:
        """Count snapshots, records and fields per date, to reconcile with the source folder."""

        def sum_over_records(count_fn):
            zero = F.lit(0).cast("bigint")
            return F.sum(
                F.aggregate("records", zero, lambda acc, record: acc + count_fn(record))
            )

        def count_null_fields(record):
            return F.size(record) - F.size(F.array_compact(F.map_values(record)))

        return (
            self.envelopes()
            .groupBy("ingestion_date")
            .agg(
                F.count("*").alias("snapshots"),
                F.count_if(F.size("records") == 0).alias("empty_snapshots"),
                F.sum(F.size("records")).alias("records"),
                sum_over_records(F.size).alias("fields"),
                sum_over_records(count_null_fields).alias("null_fields"),
            )
        )
