"""Tests for selecting the latest record per event from an input split too large for one task."""

from quakehouse.models import raw
from quakehouse.session import session_settings
from tests.archives import SMALL_TASK_SETTINGS, archive, get_partition_sizes
from tests.builders import collect_sorted_rows


def test_oversized_split_is_deduplicated_across_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    original_latest_by = raw.latest_by
    partition_sizes = []

    def spy_latest_by(df, *args):
        partition_sizes.extend(get_partition_sizes(df))
        return original_latest_by(df, *args)

    monkeypatch.setattr(raw, "latest_by", spy_latest_by)
    with session_settings(spark, SMALL_TASK_SETTINGS):
        latest_df = raw.get_latest_events(archive(spark, tmp_path))
    assert sum(partition_sizes) == 800 and max(partition_sizes) <= 300
    assert collect_sorted_rows(latest_df.groupBy("magnitude").count()) == [(3.0, 200)]
