"""Boundary tests for the health summary and data quality assertions."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from quakehouse.functions.status import FreshnessThresholds
from quakehouse.models.summary import summarize_at_times, to_summary
from quakehouse.quality.assertions import evaluate, get_builtin_assertions
from tests.builders import NOON, fact, make_raw_row


def test_freshness_uses_lag_rounded_to_two_decimals(spark):
    expected = {
        -3600: "OK",
        7217: "OK",
        7218: "WARNING",
        43217: "WARNING",
        43218: "FAILED",
    }
    run_times = [NOON + timedelta(seconds=lag) for lag in expected]
    summaries = (
        summarize_at_times(fact(spark, make_raw_row("a")), run_times)
        .orderBy("run_time")
        .collect()
    )
    assert [row.overall_status for row in summaries] == list(expected.values())


def test_freshness_thresholds_are_configurable(spark):
    run_time = NOON + timedelta(hours=13)
    thresholds = FreshnessThresholds(6, 24)
    assert (
        to_summary(fact(spark, make_raw_row("a")), run_time, thresholds)
        .first()
        .overall_status
        == "WARNING"
    )


@pytest.mark.parametrize(
    ("event", "statuses"),
    [
        (make_raw_row("major", magnitude=7.0), ("WARNING", "OK", "WARNING")),
        (make_raw_row("no depth", depth=0.0), ("OK", "WARNING", "WARNING")),
        (make_raw_row("unparsed", depth=None, at="?"), ("OK", "OK", "OK")),
    ],
)
def test_anomaly_and_quality_statuses(spark, event, statuses):
    row = to_summary(fact(spark, event), NOON).first()
    assert (row.anomaly_status, row.quality_status, row.overall_status) == statuses


def test_each_builtin_assertion_detects_a_violation(spark):
    boundary_row = make_raw_row(
        "fine", NOON + timedelta(hours=1), magnitude=11.0, at="-11,141"
    )
    invalid_row = make_raw_row(
        "bad", NOON + timedelta(seconds=3601), magnitude=0.0, at="-12.5"
    )
    events_df = fact(spark, boundary_row, boundary_row, invalid_row).unionByName(
        spark.range(1).select(
            F.lit("huge").alias("magnitude_category"),
            F.lit("Deep").alias("depth_category"),
        ),
        allowMissingColumns=True,
    )
    summary_df = spark.range(2).select(
        F.when(F.col("id") == 0, "ok").alias("overall_status")
    )
    layers = {"staging": events_df, "fact": events_df, "summary": summary_df}
    results = evaluate(layers, get_builtin_assertions(NOON)).collect()
    assert [(row.failures, row.passed) for row in results] == [(1, False)] * 15
