"""Access to a dataset folder, which stores each input table as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quakehouse import schemas
from quakehouse.operators.frames import repartition_small_scan

RAW_TABLE = "raw_earthquake"


@dataclass(frozen=True)
class Dataset:
    """Reader for the input tables in a folder, using explicit schemas."""

    spark: SparkSession
    folder: str

    def feed_sources(self) -> DataFrame:
        """Read the registered feeds and their freshness thresholds."""
        return self._read("feed_sources", schemas.FEED_SOURCES)

    def feed_polls(self) -> DataFrame:
        """Read the landed responses that have not been loaded yet."""
        return repartition_small_scan(
            self._read("feed_polls", schemas.FEED_POLLS), "poll_id"
        )

    def snapshot_files(self) -> DataFrame:
        """Read the snapshot folder contents, stored as one row per file."""
        return repartition_small_scan(
            self._read("snapshot_files", schemas.SNAPSHOT_FILES), "file_path"
        )

    def feed_records(self) -> DataFrame:
        """Read the flat delivery archive, one row per delivered record."""
        records = self._read("feed_records", schemas.FEED_RECORDS)
        return repartition_small_scan(records, "delivery_id", "record_pos")

    def raw_events(self) -> DataFrame:
        """Read the raw table, one row per event."""
        return self._read(RAW_TABLE, schemas.RAW_EVENTS)

    def model_runs(self) -> DataFrame:
        """Read the model run timestamps."""
        return self._read("model_runs", schemas.MODEL_RUNS)

    def backfill_requests(self) -> DataFrame:
        """Read the date ranges requested for backfill."""
        return self._read("backfill_requests", schemas.BACKFILL_REQUESTS)

    def check_rules(self) -> DataFrame:
        """Read the user-defined data quality rules for the fact table."""
        return self._read("check_rules", schemas.CHECK_RULES)

    def location(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(name))
