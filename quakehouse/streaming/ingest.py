"""Streaming version of the scheduled job, reading polls from a landing folder."""

from dataclasses import replace

from pyspark.sql import DataFrame

from quakehouse.plans.refresh import (
    DEFAULT_OPTIONS,
    RunOptions,
    merge_behind_watermarks,
)
from quakehouse.plans.runs import RunVerdict, run_models_and_checks, run_scheduled_job
from quakehouse.plans.warehouse import Warehouse
from quakehouse.streaming.landing import process_available_batches


def ingest_stream(
    warehouse: Warehouse,
    stream_df: DataFrame,
    snapshot_folder: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> RunVerdict:
    """Run each new batch of polls through the snapshot, raw load, model and assertion steps.

    All state is in the warehouse, where each step upserts by key, so batch retries are idempotent.
    Every loaded row reaches staging, even if its batch is no newer than the previous one.
    Checks run even without new data, because that is when the warehouse becomes stale.
    """
    results = []

    def backfill_staging(events_df: DataFrame) -> None:
        merge_behind_watermarks(warehouse, events_df, options)

    def process_batch(polls_df: DataFrame, _: int) -> None:
        results.append(
            run_scheduled_job(
                warehouse, polls_df, snapshot_folder, options, backfill_staging
            )
        )

    if not process_available_batches(stream_df, warehouse.root, process_batch):
        return run_models_and_checks(warehouse, options)
    return replace(
        results[-1], polls_usable=all(result.polls_usable for result in results)
    )
