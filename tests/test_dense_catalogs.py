"""Test spatially dense catalogs, where pairwise event comparison would be too slow."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from quakehouse import plain_sql
from quakehouse.analytics import queries
from quakehouse.analytics.aftershocks import aftershock_summary, build_comparison_groups
from quakehouse.analytics.declustering import decluster
from quakehouse.analytics.duplicates import identity_clusters
from quakehouse.operators.proximity import to_points
from quakehouse.session import session_settings
from tests import awkward
from tests.builders import NOON, fact, make_raw_row, collect_sorted_rows
from tests.comparison import assert_matches_sql

DENSE_EVENT_COUNT = 200_000


@pytest.fixture(scope="module")
def swarm_dir(tmp_path_factory):
    """Write an earthquake swarm with long chains of neighbors and many time and magnitude ties."""
    rng = Random(3)
    rows = [
        make_raw_row(
            f"{rng.random():.9f}",
            NOON + timedelta(seconds=100 * rng.randint(0, 40) + rng.randint(0, 25)),
            magnitude=rng.randint(20, 70) / 10,
            at=f"{rng.gauss(0, 0.15)},{rng.gauss(120, 0.15)}",
        )
        for _ in range(1_500)
    ]
    return awkward.write_dataset(
        tmp_path_factory.mktemp("swarm"), {"raw_earthquake": rows}
    )


@pytest.fixture
def crowd(spark):
    row_id = F.col("id")
    return spark.range(DENSE_EVENT_COUNT).select(
        F.format_string("%06d", row_id).alias("event_id"),
        F.timestamp_micros(row_id * 100).alias("event_datetime"),
        F.timestamp_micros(row_id).alias("ingestion_time"),
        (row_id / DENSE_EVENT_COUNT / 100).alias("latitude"),
        F.lit(120.0).alias("longitude"),
        F.when(row_id == 0, 7.0).otherwise(4.0).alias("magnitude"),
        F.lit(True).alias("magnitude_valid"),
    )


@pytest.mark.parametrize("name", ["decluster_catalog", "event_identity_clusters"])
def test_swarm_matches_brute_force_across_partitions_and_batches(
    spark, swarm_dir, many_partitions, name
):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        result = getattr(queries, name)(spark, swarm_dir)
    assert_matches_sql(result, plain_sql.statement(name), swarm_dir)


def test_dense_duplicates_form_single_cluster(crowd):
    members = identity_clusters(crowd)
    clusters = members.groupBy("cluster_id", "cluster_size", "is_preferred").count()
    assert collect_sorted_rows(clusters) == [
        ("000000", DENSE_EVENT_COUNT, False, DENSE_EVENT_COUNT - 1),
        ("000000", DENSE_EVENT_COUNT, True, 1),
    ]


def test_dense_clusters_beyond_distance_threshold_are_not_merged(crowd):
    is_east = F.col("event_id").cast("int") % 2
    events_df = crowd.withColumn("longitude", 120 + 0.25 * is_east)
    clusters = (
        identity_clusters(events_df).select("cluster_id", "cluster_size").distinct()
    )
    assert collect_sorted_rows(clusters) == [
        ("000000", DENSE_EVENT_COUNT // 2),
        ("000001", DENSE_EVENT_COUNT // 2),
    ]


def test_dense_aftershocks_are_assigned_the_same_parent(crowd, many_partitions):
    families = (
        decluster(crowd).groupBy("generation", "parent_id", "family_size").count()
    )
    assert collect_sorted_rows(families) == [
        (0, None, DENSE_EVENT_COUNT, 1),
        (1, "000000", DENSE_EVENT_COUNT, DENSE_EVENT_COUNT - 1),
    ]


def test_duplicate_mainshocks_and_aftershocks_avoid_join_explosion(crowd):
    is_mainshock = F.col("event_id").cast("int") < DENSE_EVENT_COUNT // 2
    duplicates_df = crowd.withColumns(
        {
            "event_datetime": F.timestamp_seconds(
                F.when(is_mainshock, 0).otherwise(60)
            ),
            "magnitude": F.when(is_mainshock, 7.0).otherwise(4.0),
            "latitude": F.lit(0.0),
        }
    )
    counts = (
        aftershock_summary(duplicates_df)
        .groupBy("aftershocks", "first_hour_aftershocks")
        .count()
    )
    assert collect_sorted_rows(counts) == [
        (DENSE_EVENT_COUNT // 2, DENSE_EVENT_COUNT // 2, DENSE_EVENT_COUNT // 2)
    ]


def generate_distinct_events(n_events: int) -> list[tuple]:
    """Generate distinct events spanning two days and roughly 80 km. About 10% are major."""
    rng = Random(n_events)
    return [
        make_raw_row(
            str(i),
            NOON + timedelta(minutes=rng.randrange(2_880)),
            magnitude=rng.randint(20, 75) / 10,
            at=f"{rng.gauss(0, 0.15)},{rng.gauss(120, 0.15)}",
        )
        for i in range(n_events)
    ]


def test_aftershock_counts_for_distinct_events_match_brute_force(spark, tmp_path):
    dataset_dir = awkward.write_dataset(
        tmp_path, {"raw_earthquake": generate_distinct_events(6_000)}
    )
    result = queries.aftershock_counts(spark, dataset_dir)
    assert_matches_sql(result, plain_sql.statement("aftershock_counts"), dataset_dir)


def test_comparison_groups_grow_slower_than_pair_count(spark):
    def count_groups_and_pairs(n_events: int) -> tuple[int, int]:
        points_df = to_points(
            fact(spark, *generate_distinct_events(n_events)), "magnitude"
        ).drop("event_id")
        groups_df = build_comparison_groups(points_df.withColumn("events", F.lit(1)))
        return groups_df.agg(
            F.count("*"), F.sum(F.when(F.col("follows"), F.col("events")))
        ).first()

    (small_groups, small_pairs), (large_groups, large_pairs) = count_groups_and_pairs(
        2_000
    ), count_groups_and_pairs(16_000)
    assert large_pairs > 50 * small_pairs
    assert large_groups / small_groups < 0.6 * large_pairs / small_pairs
