"""Tests for ordering readings across many events with few records each."""

from quakehouse.models.history import build_version_history
from quakehouse.monitoring.feeds import summarize_daily_loads
from quakehouse.session import session_settings
from tests.archives import SMALL_TASK_SETTINGS, archive, get_partition_sizes
from tests.builders import NOON, collect_sorted_rows


def test_small_groups_are_sorted_in_partitions_of_bounded_size(spark, tmp_path):
    records_df = archive(spark, tmp_path)
    with session_settings(spark, SMALL_TASK_SETTINGS):
        partition_sizes = get_partition_sizes(build_version_history(records_df))
        report = collect_sorted_rows(summarize_daily_loads(records_df))
    assert sum(partition_sizes) == 600 and max(partition_sizes) <= 150
    assert report == [(1, NOON.date(), 3, 600, 0, 200, 400, 0)]
