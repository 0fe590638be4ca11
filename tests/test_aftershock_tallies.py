"""Test that aftershocks are counted within tasks, storing or shuffling only events and totals."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quakehouse import plain_sql
from quakehouse.analytics import queries
from quakehouse.analytics.aftershocks import aftershock_summary, build_comparison_groups
from quakehouse.operators.proximity import to_points
from quakehouse.session import session_settings
from tests import awkward
from tests.builders import fact
from tests.comparison import assert_matches_sql
from tests.test_dense_catalogs import generate_distinct_events


def test_dense_sequence_checkpoints_few_rows_per_event(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    aftershock_summary(fact(spark, *generate_distinct_events(3_000))).collect()
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) <= 3 * 3_000


def test_in_task_comparisons_grow_slower_than_pair_count(spark):
    def count_comparisons_and_pairs(n_events: int) -> tuple[int, int]:
        points_df = to_points(
            fact(spark, *generate_distinct_events(n_events)), "magnitude"
        ).drop("event_id")
        groups_df = build_comparison_groups(points_df.withColumn("events", F.lit(1)))
        return groups_df.agg(F.sum("comparisons"), F.sum("events")).first()

    (small_comparisons, small_pairs), (large_comparisons, large_pairs) = (
        count_comparisons_and_pairs(2_000),
        count_comparisons_and_pairs(16_000),
    )
    assert large_comparisons / small_comparisons < 0.6 * large_pairs / small_pairs


def test_counts_match_brute_force_when_bounding_boxes_span_tasks(
    spark, tmp_path, many_partitions
):
    dataset_dir = awkward.write_dataset(
        tmp_path, {"raw_earthquake": generate_distinct_events(1_000)}
    )
    result = queries.aftershock_counts(spark, dataset_dir)
    assert_matches_sql(result, plain_sql.statement("aftershock_counts"), dataset_dir)
