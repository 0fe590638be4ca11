"""Tests that custom assertions and unusable polls fail a run. All polls are synthetic."""

import shlex
from datetime import date

import pytest

from quakehouse import schemas
from quakehouse.cli import main
from quakehouse.operators.frames import create_local_df
from quakehouse.plans import queries
from quakehouse.plans.warehouse import Warehouse
from quakehouse.quality.own_checks import evaluate_queries
from tests.builders import (
    NOON,
    magnitudes,
    make_poll,
    polls,
    record,
    collect_sorted_rows,
)
from tests.comparison import connect

RUN_ARGS = "--warehouse @w --input @polls --snapshots @s --clock 2026-04-01T13:00Z"


@pytest.fixture
def cli(spark, tmp_path):
    return lambda command: main(
        shlex.split(command.replace("@", f"{tmp_path}/")), spark
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/w")


@pytest.fixture
def land(spark, tmp_path):
    return (
        lambda *rows: polls(spark, *rows)
        .write.mode("append")
        .parquet(f"{tmp_path}/polls")
    )


def test_assertion_queries_isolate_errors_and_are_read_only(spark, tmp_path):
    sql_by_name = {
        "unknown": "SELECT nothing FROM raw",
        "raises": "SELECT id / (id - id) FROM raw",
        "writes": f"INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING parquet SELECT * FROM raw",
        "passes": "SELECT * FROM raw WHERE '{a}' = 'b';",
        "fails": "WITH big AS (SELECT * FROM raw WHERE id > 0) SELECT id, 'x' AS y FROM big -- why",
    }
    results_df, violations_df = evaluate_queries({"raw": spark.range(2)}, sql_by_name)
    outcomes = {
        row.assertion: (row.failures, row.outcome, row.reason)
        for row in results_df.collect()
    }
    assert [outcomes[name][1] for name in sql_by_name] == [
        "error",
        "error",
        "error",
        "pass",
        "fail",
    ]
    assert (
        "nothing" in outcomes["unknown"][2]
        and "DIVIDE_BY_ZERO" in outcomes["raises"][2]
    )
    assert collect_sorted_rows(violations_df) == [("fails", '{"id":1,"y":"x"}')]
    assert not (tmp_path / "out").exists()


def test_custom_check_violations_fail_run_stream_and_rebuild(
    spark, cli, land, warehouse, tmp_path
):
    land(make_poll(1, NOON, record("A"), record("B", Kedalaman="900 km")))
    (tmp_path / "sql").mkdir()
    too_deep_sql = "SELECT wilayah FROM stg_earthquake WHERE depth_km > 800"
    (tmp_path / "sql/too_deep.sql").write_text(too_deep_sql)
    rules = [
        (1, "range", "depth_km", None, 0.0, 800.0, "raw"),
        (2, "unique", "event_id", None, None, None, None),
    ]
    create_local_df(spark, rules, f"{schemas.CHECK_RULES}, layer STRING").write.parquet(
        f"{tmp_path}/r"
    )

    assert cli(f"run {RUN_ARGS} --assertions @sql") == 1
    assert collect_sorted_rows(warehouse.query_offenders.read()) == [("too_deep", "B")]
    assert cli(f"stream {RUN_ARGS} --rules @r --check-from 2026-04-01") == 1
    assert collect_sorted_rows(
        warehouse.rule_results.read().select("layer", "rule_id", "outcome")
    ) == [
        ("fact", 2, "pass"),
        ("raw", 1, "fail"),
        ("raw", 2, "pass"),
        ("staging", 2, "pass"),
    ]
    tested_from_df = warehouse.check_results.read().select("tested_from").distinct()
    assert collect_sorted_rows(tested_from_df) == [(date(2026, 4, 1),)]
    rebuild_cmd = "rebuild --warehouse @w --snapshots @s --clock 2026-04-01T13:00Z"
    assert (cli(f"{rebuild_cmd} --assertions @sql"), cli(rebuild_cmd)) == (1, 0)
    assert magnitudes(warehouse.fact.read()) == {"A": 5.0, "B": 5.0}


def test_require_usable_aborts_run_when_all_polls_fail(cli, land, warehouse, tmp_path):
    land(make_poll(1, NOON, record("A"), status=503))
    ingest_cmd = "ingest --warehouse @w --input @polls --snapshots @s"
    assert (cli(ingest_cmd), cli(f"{ingest_cmd} --require-usable")) == (0, 1)
    assert cli(f"run {RUN_ARGS} --require-usable") == 1
    assert collect_sorted_rows(warehouse.poll_problems.read().select("outcome")) == [
        ("failed",)
    ]
    assert not warehouse.staging.exists() and not (tmp_path / "s").exists()
    land(make_poll(2, NOON, feed_id=2))
    assert cli(f"{ingest_cmd} --require-usable") == 0


def test_polls_with_same_timestamp_in_separate_batches_reach_staging(
    cli, land, warehouse
):
    land(make_poll(1, NOON, record("A")))
    land(make_poll(2, NOON, record("B"), feed_id=2))
    assert cli(f"stream {RUN_ARGS} --files-per-batch 1 --merge-late") == 0
    for layer in (warehouse.raw, warehouse.staging, warehouse.fact):
        assert magnitudes(layer.read()) == {"A": 5.0, "B": 5.0}
