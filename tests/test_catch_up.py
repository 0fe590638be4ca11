"""Test incremental runs before and after a backfill against a dict-based reference model."""

from itertools import pairwise

import pytest

from quakehouse import plain_sql
from quakehouse.plans import queries
from quakehouse.plans.catch_up import Backfill, catch_up
from quakehouse.plans.warehouse import Warehouse
from quakehouse.sources.dataset import Dataset
from tests.builders import collect_sorted_rows
from tests.comparison import connect
from tests.faults import Stopped, stop_before_publishing


def compute_expected_run_log(
    data_dir: str, run_times: tuple, backfill_after: int
) -> list[tuple]:
    with connect(data_dir) as conn:
        records, backfill_records = (
            conn.sql(plain_sql.statement(name)).to_arrow_table().to_pylist()
            for name in ("ordered_records", "archive_replay")
        )
    records.sort(key=lambda row: row["turn"])

    def filter_after_watermark(source: dict, target: dict, column: str) -> dict:
        watermark = max((row[column] for row in target.values()), default=None)
        return {
            key: row
            for key, row in source.items()
            if watermark is None or row[column] > watermark
        }

    def count_stale_rows(layer: dict) -> int:
        columns = ("magnitude", "depth_km")
        return sum(
            any(row[col] != raw[key][col] for col in columns)
            for key, row in layer.items()
        )

    raw, staging, fact, run_log = {}, {}, {}, []
    for run_no, (start, end) in enumerate(
        pairwise([None, *run_times[:-1], None]), start=1
    ):
        if run_no == backfill_after + 1:
            raw |= {row["event_id"]: row for row in backfill_records}
        for row in records:
            ingestion_time = row["ingestion_time"]
            if (start is None or ingestion_time > start) and (
                end is None or ingestion_time <= end
            ):
                raw[row["event_id"]] = row
        staging_updates = filter_after_watermark(raw, staging, "ingestion_time")
        staging |= staging_updates
        fact |= filter_after_watermark(staging, fact, "datetime")
        run_time = run_times[run_no - 1]
        latest_event_time = max(
            (row["datetime"] for row in fact.values()), default=None
        )
        lag_hours = round(
            (run_time - (latest_event_time or run_time)).total_seconds() / 3600, 2
        )
        status = "FAILED" if lag_hours > 12 else "WARNING" if lag_hours > 2 else "OK"
        row_counts = map(len, (raw, staging, fact, staging_updates))
        run_log.append(
            (
                run_no,
                run_time,
                *row_counts,
                count_stale_rows(staging),
                count_stale_rows(fact),
                latest_event_time,
                status,
            )
        )
    return run_log


def test_run_log_matches_reference_on_sample_data(spark, sample_dir):
    run_log = sorted(collect_sorted_rows(queries.catchup_runs(spark, sample_dir)))
    assert run_log == compute_expected_run_log(sample_dir, queries.CATCH_UP_TIMES, 8)


def test_resume_after_failure_applies_runs_and_backfill_exactly_once(
    spark, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    run_times = queries.CATCH_UP_TIMES[4::4]
    backfill = Backfill(dataset.snapshot_files(), queries.REPLAY_DATES, after_run=0)

    def resume():
        return catch_up(
            Warehouse(spark, str(tmp_path)), dataset.feed_records(), run_times, backfill
        )

    for table in ("staging", "run_log"):
        with stop_before_publishing(table), pytest.raises(Stopped):
            resume()
    assert sorted(collect_sorted_rows(resume())) == compute_expected_run_log(
        awkward_dir, run_times, 0
    )
    assert resume().count() == 2
