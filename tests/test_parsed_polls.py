"""Tests for materializing parsed polls between the steps of live ingestion."""

from pyspark.sql import functions as F

from quakehouse.plans.ingest import ingest_polls
from quakehouse.plans.warehouse import Warehouse
from quakehouse.sources import snapshots
from tests.builders import NOON, magnitudes, make_poll, polls, record


def test_large_poll_partition_is_read_back_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    response_df = polls(spark, make_poll(0, NOON, record("a"))).drop("poll_id")
    polls_df = (
        spark.range(25_000, numPartitions=1)
        .toDF("poll_id")
        .crossJoin(F.broadcast(response_df))
    )
    original_write_snapshots = snapshots.write_snapshots
    partition_sizes = []

    def spy_write_snapshots(parsed_df, folder):
        partition_sizes.extend(
            dict(parsed_df.groupBy(F.spark_partition_id()).count().collect()).values()
        )
        return original_write_snapshots(parsed_df, folder)

    monkeypatch.setattr(snapshots, "write_snapshots", spy_write_snapshots)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    report = ingest_polls(warehouse, polls_df, str(tmp_path / "snapshots"))
    assert (
        report.polls["loaded"] == sum(partition_sizes) == 25_000
        and max(partition_sizes) <= 20_000
    )
    assert magnitudes(warehouse.raw.read()) == {"a": 5.0}
