"""Test deduplication of an archive that is too large for a single task."""

from quakehouse.session import session_settings
from quakehouse.sources.extracts import extract_from_archive
from quakehouse.sources.table import Table
from tests.archives import SMALL_TASK_SETTINGS, archive, get_partition_sizes


def test_deduplicates_with_bounded_partition_sizes(spark, tmp_path):
    with session_settings(spark, SMALL_TASK_SETTINGS):
        records_df = extract_from_archive(
            archive(spark, tmp_path), Table(spark, str(tmp_path / "skipped"))
        )
    partition_sizes = get_partition_sizes(records_df)
    assert sum(partition_sizes) == 600 and max(partition_sizes) <= 100
