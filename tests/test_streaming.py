"""Test that streaming results are unaffected by batch boundaries, duplicates and restarts."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quakehouse import plain_sql, schemas
from quakehouse.functions.times import utc
from quakehouse.operators.frames import create_local_df
from quakehouse.sources.dataset import Dataset
from quakehouse.sources.table import Table
from quakehouse.streaming import events, feeds, seismicity
from quakehouse.streaming.landing import read_landing_stream
from quakehouse.streaming.queries import BOARD_CLOCK
from tests.builders import NOON, make_raw_row, collect_sorted_rows
from tests.comparison import assert_matches_sql
from tests.faults import stop_before_publishing


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def run_with_stop(spark, tmp_path):
    """Run a job on two batches, fail the second just before a table commit, then restart."""

    def run(job, first_batch_df, second_batch_df, stop_at: str):
        landing_dir = str(tmp_path / "landing")
        state_dir = str(tmp_path / "state")
        first_batch_df.write.mode("append").parquet(landing_dir)
        stream_df = read_landing_stream(spark, landing_dir, first_batch_df.schema)
        job(stream_df, state_dir)
        second_batch_df.write.mode("append").parquet(landing_dir)
        expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
        with stop_before_publishing(stop_at), expect_failure:
            job(stream_df, state_dir)
        return job(stream_df, state_dir).read()

    return run


def split_by_time(df, time_col: str):
    median = df.agg(F.percentile_approx(F.unix_micros(time_col), 0.5)).first()[0]
    return df.where(F.unix_micros(time_col) <= median), df.where(
        F.unix_micros(time_col) > median
    )


@pytest.mark.parametrize(
    ("name", "job", "stop_at"),
    [
        ("stream_latest_state", events.track_latest_state, "latest_state"),
        ("stream_hourly_counts", events.track_hourly_counts, "hourly_counts"),
        ("stream_sliding_quality", feeds.track_sliding_quality, "sliding_quality"),
    ],
)
def test_out_of_order_batches_with_duplicates_match_sql(
    data, run_with_stop, name, job, stop_at
):
    _, newer_df = split_by_time(data.feed_records(), "ingestion_time")
    result_df = run_with_stop(job, newer_df, data.feed_records(), stop_at)
    assert_matches_sql(result_df, plain_sql.statement(name), data.folder)


@pytest.mark.parametrize(
    ("name", "job", "stop_at"),
    [
        ("stream_major_alerts", events.raise_major_alerts, "major_alerts"),
        ("stream_late_events", feeds.divert_late_events, "feed_marks"),
    ],
)
def test_in_order_batches_with_duplicates_match_sql(
    data, run_with_stop, name, job, stop_at
):
    older_df, _ = split_by_time(data.feed_records(), "ingestion_time")
    result_df = run_with_stop(job, older_df, data.feed_records(), stop_at)
    assert_matches_sql(result_df, plain_sql.statement(name), data.folder)


def make_archived_record(index: int, time: datetime, feed_id: int = 1) -> tuple:
    """Build a synthetic archived record whose ingestion time equals its event time."""
    return (
        index,
        0,
        feed_id,
        time,
        "",
        time.isoformat(),
        f"1.{index},100",
        "7.5",
        "9 km",
        "",
        "",
    )


@pytest.mark.parametrize(
    ("job", "schema"),
    [
        (events.track_latest_state, schemas.FEED_RECORDS),
        (feeds.track_sliding_quality, schemas.FEED_RECORDS),
        (seismicity.track_sessions, schemas.RAW_EVENTS),
        (seismicity.watch_aftershocks, schemas.RAW_EVENTS),
    ],
    ids=["latest state", "sliding quality", "sessions", "aftershocks"],
)
def test_batch_prunes_unrelated_partitions_and_uses_no_state_store(
    spark, tmp_path, job, schema
):
    def ingest_event(time: datetime) -> None:
        is_raw = schema == schemas.RAW_EVENTS
        row = (
            make_raw_row(str(time), time, 7.5)
            if is_raw
            else make_archived_record(time.day, time)
        )
        create_local_df(spark, [row], schema).write.mode("append").parquet(
            f"{tmp_path}/landing"
        )
        job(
            read_landing_stream(spark, f"{tmp_path}/landing", schema),
            f"{tmp_path}/view",
        )

    ingest_event(NOON)
    # Corrupt the first day's files so that the stream fails if it reads any of them.
    first_day_files = list(tmp_path.glob("view/*/data/*/utc_day=2026-04-01/*.parquet"))
    for file in first_day_files:
        file.write_bytes(b"damaged")
    ingest_event(utc(2026, 4, 5, 12))
    assert first_day_files and not (tmp_path / "view/checkpoint/state").exists()


def test_out_of_order_arrivals_are_reported_once(spark, run_with_stop, tmp_path):
    earlier_time = utc(2026, 4, 1, 9)
    records = [
        make_archived_record(1, NOON),
        make_archived_record(2, earlier_time),
        make_archived_record(3, earlier_time, feed_id=2),
    ]
    batches = [
        create_local_df(spark, rows, schemas.FEED_RECORDS)
        for rows in (records[:1], records)
    ]
    run_with_stop(feeds.divert_late_events, *batches, "first_arrivals")
    out_of_order_df = Table(spark, f"{tmp_path}/state/out_of_order").read()
    assert collect_sorted_rows(out_of_order_df.select("feed_id", "arrived_at")) == [
        (1, earlier_time)
    ]


def test_late_events_merge_into_existing_sessions(data, run_with_stop):
    batches = split_by_time(data.raw_events(), "ingestion_time")
    sessions_df = run_with_stop(
        seismicity.track_sessions, *reversed(batches), "sessions"
    )
    expected_sql = plain_sql.statement("stream_swarm_sessions")
    assert_matches_sql(seismicity.filter_swarms(sessions_df), expected_sql, data.folder)


def test_aftershocks_can_arrive_before_mainshock(data, run_with_stop):
    raw_df = data.raw_events()
    is_major = F.col("magnitude") >= 7
    job = seismicity.watch_aftershocks
    pairs_df = run_with_stop(
        job, raw_df.where(~is_major), raw_df.where(is_major), "aftershock_watch"
    )
    assert_matches_sql(
        pairs_df, plain_sql.statement("stream_aftershock_watch"), data.folder
    )


def test_stale_feeds_are_detected_without_new_polls(
    spark, data, run_with_stop, tmp_path
):
    job = partial(
        feeds.track_feed_freshness, sources=data.feed_sources(), clock=BOARD_CLOCK
    )
    _, newer_df = split_by_time(data.feed_polls(), "polled_at")
    freshness_df = run_with_stop(job, newer_df, data.feed_polls(), "feed_freshness")
    assert_matches_sql(
        freshness_df, plain_sql.statement("stream_feed_freshness"), data.folder
    )
    assert ("pass",) in collect_sorted_rows(freshness_df.select("status"))

    stream_df = read_landing_stream(
        spark, str(tmp_path / "landing"), schemas.FEED_POLLS
    )
    stale_df = job(stream_df, str(tmp_path / "state"), clock=utc(2025, 7, 9)).read()
    assert collect_sorted_rows(stale_df.select("status").distinct()) == [("error",)]
