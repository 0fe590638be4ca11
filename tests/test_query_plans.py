"""Tests for the physical plan optimizations that keep jobs efficient on large tables."""

import re

import pytest

from quakehouse.models.summary import to_summary
from quakehouse.operators.joins import lookup_join
from quakehouse.reports import discover_dataset_queries
from quakehouse.session import session_settings
from quakehouse.sources.dataset import Dataset
from quakehouse.sources.polls import extract_poll_records, with_records

# These two queries materialize results and return a scan, so inspect their plans before that step.
QUERIES = discover_dataset_queries() | {
    "feed_unwrap": lambda *args: extract_poll_records(
        with_records(Dataset(*args).feed_polls())
    ),
    "quality_summary": lambda *args: to_summary(QUERIES["fact_events"](*args)),
}


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(query) -> str:
        df = QUERIES[query](spark, sample_dir) if isinstance(query, str) else query
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["staging_events", "check_bounding_box", "felt_reports"]
)
def test_row_level_transformations_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("strong_events", "GreaterThanOrEqual(magnitude,6.0)"),
        ("check_no_future_events", "GreaterThan(datetime,"),
        ("latest_per_key", "LessThanOrEqual(ingestion_time,"),
        ("replay_impact", "GreaterThanOrEqual(file_path,ingestion_date=2025-06-10)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert pushed in plan(name)


def test_summary_scans_once_and_prunes_text_columns(plan):
    (read_schema,) = re.findall("ReadSchema: (.*)", plan("quality_summary"))
    assert not re.search("event_id|wilayah|dirasakan|source_file", read_schema)


def test_recent_strong_events_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in plan("recent_strong_events")


def test_hot_keys_are_reduced_before_shuffle(plan):
    assert "partial_max" in plan("latest_per_key")
    assert re.search(r"row_number\(\), 3, Partial", plan("region_top_events"))


@pytest.mark.parametrize(
    "name", ["feed_unwrap", "poll_outcomes", "problem_polls", "replay_impact"]
)
def test_json_is_parsed_once_without_python_udfs(plan, name):
    plan_text = plan(name)
    assert plan_text.count("from_json(") == 1
    assert not re.search("EvalPython|MapInArrow|MapInPandas", plan_text)


@pytest.mark.parametrize(
    "name",
    ["replay_totals", "backfill_dry_run", "aftershock_counts", "near_duplicate_events"],
)
def test_range_conditions_become_equi_joins(plan, name):
    assert not re.search("NestedLoop|Cartesian", plan(name))


def test_lookup_join_broadcasts_only_within_row_limit(spark, plan):
    df, lookup_df = spark.range(100), spark.range(10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in plan(
            lookup_join(df, lookup_df, ["id"], "id", max_rows=10)
        )
        assert "SortMergeJoin" in plan(
            lookup_join(df, lookup_df, ["id"], "id", max_rows=9)
        )
