"""Tests for snapshot folders and archives on a real file system. Corrupt files are synthetic."""

import json
from datetime import date, timedelta

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from quakehouse import schemas
from quakehouse.operators.frames import create_local_df
from quakehouse.plans.backfill import replay
from quakehouse.plans.ingest import ingest_polls
from quakehouse.plans.warehouse import Warehouse
from quakehouse.sources import archives, snapshots
from quakehouse.sources.dataset import Dataset
from quakehouse.sources.files import write_files
from quakehouse.sources.polls import with_outcome, with_records
from quakehouse.sources.snapshots import DateRange
from tests.builders import NOON, make_poll, polls, record, collect_sorted_rows

LATER = NOON + timedelta(hours=1, microseconds=7)


@pytest.fixture
def write(spark, tmp_path):
    return lambda *rows: snapshots.write_snapshots(
        with_records(polls(spark, *rows)), str(tmp_path)
    )


def stored(folder, feed_id: int) -> str:
    return (
        folder / f"ingestion_date=2026-04-01/feed_id={feed_id}/earthquakes.json"
    ).read_text()


def test_envelope_preserves_original_records(write, tmp_path):
    records = [record("Özela", magnitude=5.5, Jam=None, extra={"n": [1, True]}), {}]
    assert write(make_poll(1, LATER, *records)) == 1
    assert "Özela" in stored(tmp_path, 1)
    assert json.loads(stored(tmp_path, 1)) == {
        "ingestion_time": LATER.isoformat(),
        "source_url": "https://feed.invalid",
        "record_count": 2,
        "records": records,
    }


def test_numeric_literals_are_preserved_so_replay_produces_same_keys(spark, tmp_path):
    records_json = (
        '[{"DateTime":"2026-04-01T06:00:00Z","Coordinates":-7.50,"Magnitude":5.20,"Kedalaman":1e2,'
        '"x":[1e999,-0,0.12345678901234567890123,true],"y":"a\\" 1.50, \\\\","z":"2.50"}]'
    )
    body = f'{{"n": 1.0, "Infogempa": {{"gempa": {records_json}}}}}'
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    folder = tmp_path / "snapshots"
    ingest_polls(warehouse, polls(spark, (*make_poll(1, NOON)[:-1], body)), str(folder))
    assert stored(folder, 1).endswith(f'"records":{records_json}}}')
    ingested_rows = collect_sorted_rows(warehouse.raw.read())
    replay(warehouse, snapshots.read_folder(spark, str(folder)))
    assert (
        len(ingested_rows) == 1
        and collect_sorted_rows(warehouse.raw.read()) == ingested_rows
    )


@pytest.mark.parametrize(
    "tail", [",null]} junk", ",{}]} junk", '],"items":[{},{}', ',{}],"x":[0']
)
def test_rejects_payload_that_breaks_out_of_json_wrapper(spark, tail):
    polls_df = polls(spark, (*make_poll(1, NOON)[:-1], "{}" + tail))
    assert with_outcome(polls_df).first().outcome == "broken"
    path = "ingestion_date=2026-04-01/feed/earthquakes.json"
    envelope = json.dumps({"ingestion_time": NOON.isoformat(), "records": []})
    files_df = create_local_df(spark, [(path, envelope + tail)], schemas.SNAPSHOT_FILES)
    assert snapshots.manifest(files_df).first().state == "unreadable"


def test_older_poll_does_not_overwrite_newer_snapshot(write, tmp_path):
    write(make_poll(2, LATER, record("new")))
    assert write(make_poll(1, NOON, record("old")), make_poll(3, NOON, feed_id=2)) == 1
    assert json.loads(stored(tmp_path, 1))["records"] == [record("new")]


def test_problem_reports_are_preserved_when_processing_other_dates(spark, tmp_path):
    paths = [f"ingestion_date=2026-04-0{day}/feed/earthquakes.json" for day in (1, 2)]
    files_df = create_local_df(
        spark, [(path, "damaged") for path in paths], schemas.SNAPSHOT_FILES
    )
    envelope = json.dumps({"ingestion_time": NOON.isoformat(), "records": []})
    steps = (
        (files_df, 1, paths),
        (files_df, 9, paths),
        (files_df.replace("damaged", envelope), 2, paths[:1]),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    archive = archives.SnapshotArchive(spark, str(tmp_path / "archive"))
    for input_df, first_day, expected_paths in steps:
        replay(warehouse, input_df, DateRange(date(2026, 4, first_day)))
        archive.compact(input_df, DateRange(date(2026, 4, first_day)))
        for table in (warehouse.snapshot_problems, archive.unreadable):
            assert (
                sorted(row.file_path for row in table.read().collect())
                == expected_paths
            )


def test_snapshot_is_overwritten_only_by_successful_poll_of_same_feed(write, tmp_path):
    write(
        *[
            make_poll(feed_id, NOON, record("A"), feed_id=feed_id)
            for feed_id in (1, 2, 3)
        ]
    )
    write(make_poll(4, LATER, feed_id=1), make_poll(5, LATER, feed_id=2, status=503))
    counts = [
        json.loads(stored(tmp_path, feed_id))["record_count"] for feed_id in (1, 2, 3)
    ]
    assert counts == [0, 1, 1]
    assert sum(path.is_file() for path in tmp_path.rglob("*")) == 3


def test_folder_round_trip_includes_empty_and_hidden_files(spark, sample_dir, tmp_path):
    files_df = Dataset(spark, sample_dir).snapshot_files().fillna("")
    folder = str(tmp_path / "with space and 100%")
    write_files(files_df, folder)
    assert collect_sorted_rows(
        snapshots.read_folder(spark, folder)
    ) == collect_sorted_rows(files_df)

    date_range = DateRange(date(2025, 6, 10), date(2025, 6, 11))
    listing_df = snapshots.list_folder(spark, folder, date_range)
    assert collect_sorted_rows(
        listing_df.select(F.substring("file_path", 16, 10)).distinct()
    ) == [
        ("2025-06-10",),
        ("2025-06-11",),
    ]


def test_files_round_trip_on_another_file_system(
    spark, sample_dir, tmp_path, monkeypatch
):
    subtree_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        "quakehouse.sources.files.arrow_location", lambda _, path: (subtree_fs, path)
    )
    files_df = Dataset(spark, sample_dir).snapshot_files().fillna("")
    assert write_files(files_df, "bucket") == files_df.count()
    assert collect_sorted_rows(
        snapshots.read_folder(spark, "bucket")
    ) == collect_sorted_rows(files_df)


def test_snapshot_with_invalid_utf8_is_unreadable(spark, tmp_path):
    path = tmp_path / "ingestion_date=2026-04-01/_feed/earthquakes.json"
    path.parent.mkdir(parents=True)
    path.write_bytes(
        b'{"ingestion_time": "2026-04-01T00:00:00Z", "records": [], "x": "\xff"}'
    )
    manifest_df = snapshots.manifest(snapshots.read_folder(spark, str(tmp_path)))
    assert collect_sorted_rows(manifest_df.select("state")) == [("unreadable",)]


def test_missing_folder_returns_no_snapshots(spark, tmp_path):
    assert snapshots.read_folder(spark, str(tmp_path / "missing")).collect() == []


def test_append_history_skips_existing_envelopes(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    envelopes_df = archives.pack_envelopes(
        dataset.feed_records(), dataset.feed_sources()
    )
    for batch_df in (envelopes_df.where("feed_id = 1"), envelopes_df, envelopes_df):
        archives.append_history(batch_df, str(tmp_path))
    assert collect_sorted_rows(
        archives.read_history(spark, str(tmp_path))
    ) == collect_sorted_rows(envelopes_df)


def test_repeated_compaction_does_not_duplicate_snapshots(spark, awkward_dir, tmp_path):
    files_df = Dataset(spark, awkward_dir).snapshot_files()
    archive = archives.SnapshotArchive(spark, str(tmp_path))
    archive.compact(files_df, DateRange(last=date(2025, 6, 15)))
    unreadable_count = archive.compact(files_df)
    readable_df = snapshots.parse_envelopes(files_df).where("records IS NOT NULL")
    assert collect_sorted_rows(archive.envelopes()) == collect_sorted_rows(readable_df)
    assert (
        unreadable_count
        == snapshots.manifest(files_df).where("state = 'unreadable'").count()
        > 0
    )
