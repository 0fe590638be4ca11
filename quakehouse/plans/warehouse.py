"""Warehouse table definitions and event upserts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quakehouse.models.raw import has_irreproducible_key
from quakehouse.operators.reuse import cached
from quakehouse.schemas import RAW_COLUMNS, RAW_EVENTS
from quakehouse.sources.table import Table

EVENT_KEY = ("event_id",)

# Full table names for the layers. SQL queries can use either the short or the full name.
SQL_TABLE_NAMES = {
    "raw": "raw_earthquake",
    "staging": "stg_earthquake",
    "fact": "fact_earthquake",
    "summary": "earthquake_quality_summary",
}

_MODEL_WATERMARK_COLUMNS = ("ingestion_time", "event_datetime")


class Warehouse:
    """The layer and report tables stored under one root directory.

    Event tables are partitioned by event date. Feeds deliver recent events, so an upsert rewrites
    only a few partitions regardless of how much history is stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = Table(spark, f"{root}/raw", "datetime", marked=["ingestion_time"])
        self.staging = Table(
            spark, f"{root}/staging", "event_datetime", marked=_MODEL_WATERMARK_COLUMNS
        )
        self.fact = Table(
            spark, f"{root}/fact", "event_datetime", marked=_MODEL_WATERMARK_COLUMNS
        )
        self.fact_totals = Table(spark, f"{root}/fact_totals")
        self.summary = Table(spark, f"{root}/summary")
        self.check_results = Table(spark, f"{root}/check_results")
        self.rule_results = Table(spark, f"{root}/rule_results")
        self.query_results = Table(spark, f"{root}/query_results")
        self.query_offenders = Table(spark, f"{root}/query_offenders")
        self.run_log = Table(spark, f"{root}/run_log")
        self.foreign_keys = Table(spark, f"{root}/foreign_keys")
        self.poll_problems = Table(spark, f"{root}/poll_problems", "polled_at")
        self.snapshot_problems = Table(spark, f"{root}/snapshot_problems")
        self.rejected_records = Table(
            spark, f"{root}/rejected_records", "ingestion_time"
        )

    def tables(self) -> dict[str, Table]:
        """Return all tables by name, including those not yet written."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def layers(self, start_date: date | None = None) -> dict[str, DataFrame]:
        """Read raw, staging, fact and summary, excluding events before ``start_date`` if given."""
        return {name: self.tables()[name].read(start_date) for name in SQL_TABLE_NAMES}

    def register_views(self) -> None:
        """Register the current contents of each existing table as temp views for ``spark.sql``."""
        for name, table in self.tables().items():
            if table.exists():
                df = table.read()
                for view_name in {name, SQL_TABLE_NAMES.get(name, name)}:
                    df.createOrReplaceTempView(view_name)

    def adopt_raw(self, parquet_location: str, trust_keys: bool = False) -> None:
        """Initialize raw from an existing Parquet table, which is never modified.

        If an event's key was generated externally rather than by the loader, a redelivery could
        move it to another date partition. The first merge records such keys in ``foreign_keys``,
        unless ``trust_keys`` declares that there are none.
        """
        self.raw.adopt(parquet_location, RAW_EVENTS, foreign_keys=not trust_keys)

    def merge_events(
        self,
        table: Table,
        events_df: DataFrame,
        days: set[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert deduplicated events into a layer. ``days`` holds their date partitions, if known.

        The key hash includes the event time, so the matching row is in the same partition. Only the
        few externally generated keys can be elsewhere, and ``foreign_keys`` records where.
        """
        keys_recorded = self.raw.is_grouped() and self.foreign_keys.exists()
        if self.raw.has_foreign_keys() and not keys_recorded:
            keys_df = (
                self.raw.read()
                .where(has_irreproducible_key())
                .select("event_id", "datetime")
            )
            self.foreign_keys.replace(keys_df, grouped=True)
        if not self.raw.has_foreign_keys() or self.foreign_keys.is_empty():
            table.upsert(events_df, (*EVENT_KEY, table.day_column), batch_id, days)
        elif not table.is_grouped():
            table.upsert(events_df, EVENT_KEY, batch_id)
        else:
            with cached(events_df):
                matched_df = self.foreign_keys.read().join(
                    events_df, "event_id", "left_semi"
                )
                times_df = events_df.select(table.day_column).union(
                    matched_df.select("datetime")
                )
                table.upsert(events_df, EVENT_KEY, batch_id, table.days_of(times_df))

    def load_raw(self, events_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert deduplicated events into the raw table, creating it if it does not exist.

        The last write wins, even if the stored row has a later ``ingestion_time``.
        """
        self.raw.create_if_missing(RAW_EVENTS)
        self.merge_events(self.raw, events_df.select(*RAW_COLUMNS), batch_id=batch_id)
