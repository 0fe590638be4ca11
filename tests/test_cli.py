"""Test CLI commands, exit codes and outputs. All polls are synthetic."""

import json
import shlex

import pytest

from quakehouse.cli import main
from quakehouse.functions.times import utc
from quakehouse.plans.warehouse import Warehouse
from quakehouse.sources.archives import read_history
from quakehouse.sources.table import Table
from tests.builders import (
    NOON,
    magnitudes,
    make_poll,
    polls,
    record,
    collect_sorted_rows,
)


@pytest.fixture
def cli(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(
        shlex.split(command.replace("@", f"{tmp_path}/")), spark
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/w")


@pytest.fixture
def landed(spark, tmp_path):
    second_poll = make_poll(2, utc(2026, 4, 2), record("B", utc(2026, 4, 2), "7.2"))
    polls(spark, make_poll(1, NOON, record("A")), second_poll).write.json(
        f"{tmp_path}/polls"
    )
    return "--warehouse @w --input @polls --format json --snapshots @s"


def test_exits_zero_on_warning_and_nonzero_on_stale_data(cli, landed, capsys):
    assert cli(f"run {landed} --clock 2026-04-02T03:00Z") == 0
    assert cli("status --warehouse @w") == 0
    assert "WARNING" in capsys.readouterr().out
    assert cli("freshness --warehouse @w --clock 2026-04-02T03:00Z") == 0
    assert (
        cli("freshness --warehouse @w --clock 2026-04-02T03:00Z --fail-hours 2.5") == 1
    )
    assert cli("models --warehouse @w --clock 2026-04-03T00:00Z") == 0
    assert cli("status --warehouse @w") == 1

    assert cli("check --warehouse @w --clock 2026-04-03") == 0
    assert cli("check --warehouse @w --clock 2026-03-01") == 1
    assert (
        cli("check --warehouse @w --clock 2026-04-03 --forbid fact 'magnitude > 7'")
        == 1
    )
    assert cli("sql --warehouse @w 'SELECT sum(magnitude) FROM fact'") == 0
    assert "12.2" in capsys.readouterr().out
    assert cli("sql --warehouse @w 'SELECT sum(depth_km) FROM fact_earthquake'") == 0
    assert "30.0" in capsys.readouterr().out
    assert cli("analyze recent_strong_events --warehouse @w --from 2026-04-02") == 0
    assert "major" in capsys.readouterr().out


def test_stream_fails_freshness_check_without_new_data(cli, landed, warehouse):
    assert cli(f"stream {landed} --clock 2026-04-02T03:00Z") == 0
    assert cli(f"stream {landed} --clock 2026-04-03T03:00Z") == 1
    assert cli("consolidate --warehouse @w") == cli("superseded --warehouse @w") == 0
    assert magnitudes(warehouse.fact.read()) == {"A": 5.0, "B": 7.2}


def test_backfill_dry_run_lists_files_to_load(spark, cli, landed, tmp_path, capsys):
    cli(f"ingest {landed}")
    cli("backfill --warehouse @new --snapshots @s --from 2026-04-02 --dry-run")
    listing = capsys.readouterr().out
    assert "2026-04-02/feed_id=1" in listing and "2026-04-01" not in listing
    assert not (tmp_path / "new").exists()

    raw = Warehouse(spark, f"{tmp_path}/new").raw
    cli("backfill --warehouse @new --snapshots @s --from 2026-04-02")
    assert magnitudes(raw.read()) == {"B": 7.2}
    cli("compact --snapshots @s --archive @archive")
    cli("restore --warehouse @new --archive @archive --to 2026-04-01")
    assert magnitudes(raw.read()) == {"A": 5.0, "B": 7.2}


def test_rebuilds_warehouse_from_single_feed_directory(
    cli, warehouse, tmp_path, capsys
):
    partition_dir = tmp_path / "s/ingestion_date=2026-04-01"
    partition_dir.mkdir(parents=True)
    envelope = {"ingestion_time": NOON.isoformat(), "records": [record("A")]}
    (partition_dir / "earthquakes.json").write_text(json.dumps(envelope, indent=2))
    cli("manifest --snapshots @s")
    assert "stray" in capsys.readouterr().out
    single_feed_args = "--snapshots @s --single-feed main"
    assert cli(f"rebuild --warehouse @w {single_feed_args} --clock 2026-04-01T13") == 0
    assert magnitudes(warehouse.fact.read()) == {"A": 5.0}


def test_adopted_table_supports_loads_and_rule_checks(cli, warehouse, awkward_dir):
    cli(f"adopt --warehouse @w --raw {awkward_dir}/raw_earthquake.parquet")
    initial_count = warehouse.raw.read().count()
    cli(f"load --warehouse @w --input {awkward_dir}/feed_records.parquet")
    cli("models --warehouse @w --time-zone Asia/Jakarta")
    assert warehouse.fact.read().count() > initial_count
    assert not warehouse.rejected_records.read().isEmpty()
    assert cli(f"check --warehouse @w --rules {awkward_dir}/check_rules.parquet") == 1
    results = warehouse.rule_results.read().collect()
    assert len({row.rule_id for row in results}) == 135
    assert len({(row.layer, row.rule_id) for row in results}) == len(results)


def test_report_writes_parquet_output(spark, cli, awkward_dir, tmp_path):
    assert (
        cli(f"report recent_strong_events --dataset {awkward_dir} --output @report")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == 10


def test_freshness_report_uses_clock_option(cli, awkward_dir, capsys):
    for as_of, status in (("2025-01-01", "pass"), ("2026-01-01", "error")):
        cli(f"report source_freshness --dataset {awkward_dir} --clock {as_of}")
        assert status in capsys.readouterr().out


def test_extract_logs_skipped_inputs(spark, cli, tmp_path):
    truncated_poll = (*make_poll(3, NOON)[:-1], '{"Infogempa": {')
    polls_df = polls(
        spark,
        make_poll(1, NOON, record("A")),
        make_poll(2, NOON, status=503),
        truncated_poll,
    )
    polls_df.write.parquet(f"{tmp_path}/polls")
    skipped_table = Table(spark, f"{tmp_path}/skipped")
    cli("extract polls --input @polls --skipped @skipped --output @records")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/records").select("wilayah")
    ) == [("A",)]
    assert collect_sorted_rows(skipped_table.read().select("poll_id", "outcome")) == [
        (2, "failed"),
        (3, "broken"),
    ]

    empty_file = "ingestion_date=2026-04-01/feed/earthquakes.json"
    (tmp_path / "s" / empty_file).parent.mkdir(parents=True)
    (tmp_path / "s" / empty_file).touch()
    cli("extract snapshots --input @s --skipped @skipped")
    assert collect_sorted_rows(skipped_table.read().select("file_path")) == [
        (empty_file,)
    ]


def test_pack_builds_history_from_flat_records(spark, cli, awkward_dir, tmp_path):
    records_path = f"{awkward_dir}/feed_records.parquet"
    cli(
        f"pack --input {records_path} --feeds {awkward_dir}/feed_sources.parquet --history @h"
    )
    total_df = read_history(spark, f"{tmp_path}/h").groupBy().sum("record_count")
    assert total_df.first()[0] == spark.read.parquet(records_path).distinct().count()
