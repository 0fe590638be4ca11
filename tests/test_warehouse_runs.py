"""Tests for successive warehouse runs: each layer's incremental strategy and failure recovery."""

from datetime import UTC, date, datetime
from hashlib import sha256
from pathlib import Path

import pytest

from quakehouse.functions.times import utc
from quakehouse.models.summary import to_summary
from quakehouse.operators.frames import create_local_df
from quakehouse.plans import backfill, refresh, runs
from quakehouse.plans.ingest import ingest_polls
from quakehouse.plans.refresh import RunOptions
from quakehouse.plans.warehouse import Warehouse
from quakehouse.schemas import RAW_EVENTS
from quakehouse.sources.dataset import Dataset
from quakehouse.sources.snapshots import DateRange, read_folder
from tests.builders import (
    magnitudes,
    make_poll,
    polls,
    make_raw_row,
    record,
    collect_sorted_rows,
)
from tests.faults import Stopped, stop_before_publishing

OPTIONS = RunOptions(clock=utc(2026, 4, 2, 12))

FIRST_DAY_POLL = make_poll(
    1,
    utc(2026, 4, 1, 12),
    record("A", utc(2026, 4, 1, 10)),
    record("B", utc(2026, 4, 1, 11), "4"),
)
# A is revised, C arrives late, D has the same event time as B, and E appears twice.
SECOND_DAY_POLL = make_poll(
    2,
    utc(2026, 4, 2, 12),
    record("A", utc(2026, 4, 1, 10), "7.1"),
    record("C", utc(2026, 4, 1, 9), "3"),
    record("D", utc(2026, 4, 1, 11), "3.5"),
    record("E", utc(2026, 4, 2, 11), "6"),
    record("E", utc(2026, 4, 2, 11), "6.2"),
)
CURRENT_MAGNITUDES = {"A": 7.1, "B": 4.0, "C": 3.0, "D": 3.5, "E": 6.2}
APPENDED_MAGNITUDES = {"A": 5.0, "B": 4.0, "E": 6.2}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "snapshots")


@pytest.fixture
def run(spark, warehouse, folder):
    return lambda poll, options=OPTIONS: runs.run_scheduled_job(
        warehouse, polls(spark, poll), folder, options
    )


def test_staging_upserts_revisions_and_fact_is_append_only(
    spark, warehouse, folder, run
):
    assert not run(FIRST_DAY_POLL).passed
    assert run(SECOND_DAY_POLL) == runs.RunVerdict(failed_checks=0, overall_status="OK")
    assert (
        magnitudes(warehouse.raw.read())
        == magnitudes(warehouse.staging.read())
        == CURRENT_MAGNITUDES
    )
    assert magnitudes(warehouse.fact.read()) == APPENDED_MAGNITUDES

    backfill_range = DateRange(last=date(2026, 4, 1))
    assert (
        backfill.replay(
            warehouse, read_folder(spark, folder), backfill_range
        ).records_processed
        == 2
    )
    refresh.run_models(warehouse, OPTIONS)
    assert magnitudes(warehouse.raw.read()) == CURRENT_MAGNITUDES | {"A": 5.0}
    assert magnitudes(warehouse.staging.read()) == CURRENT_MAGNITUDES

    refresh.run_models(warehouse, RunOptions(full_refresh=True))
    assert magnitudes(warehouse.fact.read()) == CURRENT_MAGNITUDES | {"A": 5.0}


def test_merging_late_events_matches_full_rebuild(
    spark, warehouse, folder, run, tmp_path
):
    for poll in (FIRST_DAY_POLL, SECOND_DAY_POLL):
        run(poll, RunOptions(OPTIONS.clock, merge_late=True))
    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    assert (
        runs.rebuild(rebuilt, read_folder(spark, folder), OPTIONS).overall_status
        == "WARNING"
    )
    assert magnitudes(warehouse.fact.read()) == CURRENT_MAGNITUDES
    assert collect_sorted_rows(rebuilt.fact.read()) == collect_sorted_rows(
        warehouse.fact.read()
    )


def test_recovers_from_failure_at_each_stage_without_data_loss_or_duplicates(
    warehouse, run
):
    run(FIRST_DAY_POLL)
    for table_name in ("raw", "staging", "fact", "summary", "check_results"):
        with stop_before_publishing(table_name), pytest.raises(Stopped):
            run(SECOND_DAY_POLL)
    assert run(SECOND_DAY_POLL).passed
    assert magnitudes(warehouse.staging.read()) == CURRENT_MAGNITUDES
    assert magnitudes(warehouse.fact.read()) == APPENDED_MAGNITUDES
    assert collect_sorted_rows(warehouse.summary.read().select("total_records")) == [
        (3,)
    ]


@pytest.fixture
def adopt(spark, warehouse, tmp_path):
    def seed_raw_table(*rows: tuple) -> None:
        create_local_df(spark, rows, RAW_EVENTS).write.parquet(str(tmp_path / "export"))
        warehouse.adopt_raw(str(tmp_path / "export"))

    return seed_raw_table


def compute_event_id(payload: dict) -> str:
    return sha256((payload["DateTime"] + payload["Coordinates"]).encode()).hexdigest()[
        :16
    ]


@pytest.mark.parametrize("adopted", [0, 1])
def test_incremental_run_reads_only_affected_partitions(warehouse, run, adopt, adopted):
    if adopted:
        adopt(make_raw_row("foreign", utc(2026, 4, 1, 8)))
    run(FIRST_DAY_POLL)
    # Corrupt the first day's files so that the run fails if it reads any of them.
    first_day_files = list(
        Path(warehouse.root).glob("*/data/*/utc_day=2026-04-01/*.parquet")
    )
    assert len(first_day_files) >= 3
    for file in first_day_files:
        file.write_bytes(b"damaged")

    next_poll = make_poll(2, utc(2026, 4, 2, 12), record("E", utc(2026, 4, 2, 11), "6"))
    assert run(next_poll, RunOptions(OPTIONS.clock, check_from=date(2026, 4, 2))).passed
    totals_df = warehouse.summary.read().select("total_records", "avg_magnitude")
    assert collect_sorted_rows(totals_df) == [(3 + adopted, 5.0)]


def test_incremental_summary_matches_full_recompute_after_revisions(warehouse, run):
    for poll in (FIRST_DAY_POLL, SECOND_DAY_POLL, SECOND_DAY_POLL):
        run(poll, RunOptions(OPTIONS.clock, merge_late=True))
        recomputed_df = to_summary(warehouse.fact.read(), OPTIONS.clock)
        assert collect_sorted_rows(warehouse.summary.read()) == collect_sorted_rows(
            recomputed_df
        )


def test_rejected_poll_is_reported_and_snapshotted_but_not_loaded(
    spark, warehouse, folder
):
    record_without_depth = {
        key: value for key, value in record("B").items() if key != "Kedalaman"
    }
    noon = utc(2026, 4, 1, 12)
    polls_df = polls(
        spark,
        make_poll(1, noon, record("A"), record_without_depth),
        make_poll(2, noon, status=500),
    )
    report = ingest_polls(warehouse, polls_df.union(polls_df), folder)
    assert report.polls == {
        "failed": 1,
        "broken": 0,
        "empty": 0,
        "refused": 1,
        "loaded": 0,
    }
    assert (report.snapshots_written, report.raw_rows) == (1, 0)
    problems_df = warehouse.poll_problems.read().select("poll_id", "outcome")
    assert collect_sorted_rows(problems_df) == [(1, "refused"), (2, "failed")]

    backfill.replay(warehouse, read_folder(spark, folder))
    assert collect_sorted_rows(warehouse.raw.read().select("wilayah", "depth_km")) == [
        ("A", 15.0),
        ("B", None),
    ]


def test_tracks_only_nonstandard_event_ids_and_moves_them_to_new_partition(
    warehouse, run, adopt
):
    misdated_id = compute_event_id(record("E", utc(2026, 4, 2, 11)))
    payload = {"DateTime": "2026-03-02T06:59:07+07:00", "Coordinates": "-7.5,110.3"}
    standard_row = make_raw_row(
        compute_event_id(payload),
        datetime.fromisoformat(payload["DateTime"]).astimezone(UTC),
    )
    adopt(make_raw_row(misdated_id, utc(2026, 3, 5)), standard_row)
    run(FIRST_DAY_POLL)
    run(SECOND_DAY_POLL)
    assert collect_sorted_rows(warehouse.foreign_keys.read().select("event_id")) == [
        (misdated_id,)
    ]
    for layer in (warehouse.raw, warehouse.staging):
        moved_df = (
            layer.read().where(f"event_id = '{misdated_id}'").select(layer.day_column)
        )
        assert collect_sorted_rows(moved_df) == [(utc(2026, 4, 2, 11),)]


def test_replaying_numbered_run_is_idempotent(spark, warehouse, awkward_dir):
    records_df = Dataset(spark, awkward_dir).feed_records()
    refresh.merge_numbered_run(warehouse.fact, records_df.where("feed_id = 1"), 1)
    refresh.merge_numbered_run(warehouse.fact, records_df, 2)
    rows_before_replay = collect_sorted_rows(warehouse.fact.read())
    refresh.merge_numbered_run(warehouse.fact, records_df.where("feed_id = 1"), 1)
    assert collect_sorted_rows(warehouse.fact.read()) == rows_before_replay
