"""Tests for upserting a small batch into a large table."""

from pyspark.sql import functions as F

from quakehouse.operators.joins import split_by_bloom_filter
from quakehouse.sources.table import Table
from tests.builders import collect_sorted_rows


def make_versioned_rows(spark, start: int, end: int, version: int):
    return spark.range(start, end).select(
        F.sha2(F.col("id").cast("string"), 256).alias("key"),
        F.date_from_unix_date((F.col("id") % 2).cast("int")).alias("day"),
        F.lit(version).alias("version"),
    )


def test_upsert_skips_shuffle_for_unchanged_rows_and_limits_file_count(spark, tmp_path):
    table = Table(spark, str(tmp_path), "day", marked=["seen"])

    def upsert_range(start: int, end: int, version: int) -> None:
        updates_df = make_versioned_rows(spark, start, end, version)
        table.upsert(
            updates_df.withColumn("seen", F.timestamp_seconds("version")),
            ["key", "day"],
        )

    upsert_range(0, 120_000, 0)
    upsert_range(119_990, 120_010, 1)
    upsert_range(120_005, 120_020, 2)
    stored_df = table.read()
    assert collect_sorted_rows(stored_df.groupBy("version").count()) == [
        (0, 119_990),
        (1, 15),
        (2, 15),
    ]
    file_stats = (
        stored_df.groupBy("_metadata.file_path")
        .agg(F.max("version"), F.count("*"))
        .collect()
    )
    assert sum(row_count for _, version, row_count in file_stats if version) < 100
    assert len(file_stats) <= 6


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark):
    keys_df = spark.range(5_000).select(F.nullif("id", F.lit(7)).alias("key"))
    unmatched_df, candidates_df = split_by_bloom_filter(
        keys_df, keys_df.where("key < 100"), ["key"]
    )
    assert collect_sorted_rows(
        unmatched_df.union(candidates_df)
    ) == collect_sorted_rows(keys_df)
    assert unmatched_df.where("key < 100").isEmpty() and candidates_df.count() < 110
