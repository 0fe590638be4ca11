"""Helpers for streaming from landing folders and processing all available micro-batches."""

from collections.abc import Callable
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quakehouse.models.raw import LOAD_ORDER
from quakehouse.operators.reuse import materialize, create_scratch_folder, scratch_scope
from quakehouse.session import session_settings
from quakehouse.sources.table import Table

Result = TypeVar("Result")

_MIN_FILE_ROWS = 20_000

# State grows with the data, so default to on-disk RocksDB state with changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder as a file stream. Files that reuse an earlier name are ignored."""
    reader = (
        spark.readStream.format(file_format).schema(schema).option("mode", "FAILFAST")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def process_available_batches(
    stream_df: DataFrame,
    folder: str,
    batch_handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> int:
    """Call ``batch_handler`` with each unprocessed batch and its ID, and return the batch count.

    The last batch may be retried after a restart, so ``batch_handler`` must be idempotent. Batches
    are materialized in the caller's session, so rereading one does not rerun stateful operators,
    and adaptive query execution, which stateful streams disable, applies again.
    """
    spark = stream_df.sparkSession
    processed_batch_ids = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(materialize(batch_df, spark), batch_id)
        processed_batch_ids.append(batch_id)

    with session_settings(spark, _state_settings(spark)):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return len(processed_batch_ids)


def process_new_records(
    records: DataFrame, folder: str, batch_handler: Callable[[DataFrame, int], object]
) -> None:
    """Run ``process_available_batches``, deduplicating records within and across batches.

    Seen keys are stored in a table partitioned by ingestion day, and each batch reads only its own
    partitions. Keys are committed last, so ``batch_handler`` must skip already processed batch IDs.
    """
    seen_table = Table(records.sparkSession, f"{folder}/seen_records", "ingestion_time")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_table.create_if_missing(batch_df.select(*LOAD_ORDER).schema)
        # Force a sort-merge join: the keys compress so well that Spark would broadcast millions.
        seen_df = seen_table.read_days(seen_table.days_of(batch_df)).hint("merge")
        # Deduplicate after the join so that distinct() reuses the join's shuffle.
        new_df = materialize(
            batch_df.join(seen_df, list(LOAD_ORDER), "left_anti").distinct()
        )
        batch_handler(new_df, batch_id)
        seen_table.append(new_df.select(*LOAD_ORDER), batch_id)

    process_available_batches(records, folder, process_batch)


def replay_as_stream(
    rows: DataFrame,
    arrival_order: Column,
    job: Callable[[DataFrame, str], Result],
    num_batches: int = 3,
) -> Result:
    """Replay a static table through a streaming job in batches, using scratch folders.

    Rows are batched by the numeric ``arrival_order``, with ties in the same batch. The job restarts
    from its checkpoint for each batch, as it would under a scheduler.
    """
    spark = rows.sparkSession
    landing_dir = create_scratch_folder(spark, "landing")
    output_dir = create_scratch_folder(spark, "stream")
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    row_count, quantiles = rows.agg(
        F.count("*"), F.percentile_approx(arrival_order, fractions)
    ).first()
    boundaries = sorted(set(quantiles[:-1])) if row_count else []
    # A batch may come from only a few input splits, so cap file size to let all cores read it.
    rows_per_file = max(
        row_count // num_batches // spark.sparkContext.defaultParallelism,
        _MIN_FILE_ROWS,
    )
    for lower, upper in pairwise([None, *boundaries, None]):
        batch_df = rows if lower is None else rows.where(arrival_order > lower)
        batch_df = batch_df if upper is None else batch_df.where(arrival_order <= upper)
        batch_df.write.option("maxRecordsPerFile", rows_per_file).mode(
            "append"
        ).parquet(landing_dir)
        result = job(read_landing_stream(spark, landing_dir, rows.schema), output_dir)
    return result


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings, using defaults for any the session does not set."""
    defaults = dict(_STATE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition opens its own state stores, so 200 is wasteful in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {name: spark.conf.get(name, value) for name, value in defaults.items()}
