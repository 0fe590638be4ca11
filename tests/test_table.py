"""Tests for table upserts, atomic commits and schema evolution."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quakehouse.operators.frames import SchemaChange, to_struct_type, create_local_df
from quakehouse.sources.table import Table
from quakehouse.storage import Folder
from tests.builders import collect_sorted_rows

SCHEMA = "key STRING, day DATE, value INT"
MONDAY = date(2026, 4, 6)
TUESDAY = date(2026, 4, 7)
FRIDAY = date(2026, 4, 10)
INITIAL_ROWS = [("a", MONDAY, 1), ("b", MONDAY, 2), ("c", TUESDAY, 3)]


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, SCHEMA)


@pytest.fixture
def table(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path / "table"), "day")
    table.replace(frame(*INITIAL_ROWS))
    return table


def test_upsert_rewrites_only_affected_partitions(table, frame):
    unaffected_files = table.read(TUESDAY, TUESDAY).inputFiles()
    table.upsert(frame(("a", MONDAY, None), ("d", None, 4)), ["key"])
    assert collect_sorted_rows(table.read()) == [
        ("a", MONDAY, None),
        *INITIAL_ROWS[1:],
        ("d", None, 4),
    ]
    assert table.read(TUESDAY, TUESDAY).inputFiles() == unaffected_files
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        f"utc_day={MONDAY}"
    ]


def test_upsert_moves_key_between_partitions(table, frame):
    table.upsert(frame(("c", FRIDAY, 9)), ["key"])
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS[:2], ("c", FRIDAY, 9)]


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "value", F.raise_error(F.lit("disk full")).cast("int")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_failure_before_commit_leaves_table_unchanged(spark, table, frame, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "publish_text")
        table.upsert(frame(("a", MONDAY, 9)), ["key"])
    reopened_table = Table(spark, table.location, "day")
    assert collect_sorted_rows(reopened_table.read()) == INITIAL_ROWS
    reopened_table.upsert(frame(("a", MONDAY, 9)), ["key"])
    assert collect_sorted_rows(table.read()) == [("a", MONDAY, 9), *INITIAL_ROWS[1:]]


def test_reads_have_snapshot_isolation(table, frame):
    snapshot_df = table.read()
    table.replace(frame())
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS
    assert table.is_empty() and collect_sorted_rows(table.read()) == []


def test_append_is_idempotent_per_batch_id(table, frame):
    for batch_id in (0, 0, 1, 0):
        table.append(frame(("x", FRIDAY, batch_id)), batch_id)
    assert collect_sorted_rows(table.read(FRIDAY)) == [
        ("x", FRIDAY, 0),
        ("x", FRIDAY, 1),
    ]


def test_compaction_rewrites_only_fragmented_partitions(table, frame):
    table.append(frame(("d", TUESDAY, 4)), batch_id=0)
    unaffected_files = table.read(MONDAY, MONDAY).inputFiles()
    table.consolidate()
    table.append(frame(("d", TUESDAY, 4)), batch_id=0)
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, ("d", TUESDAY, 4)]
    assert len(table.parts()) == 2
    assert table.read(MONDAY, MONDAY).inputFiles() == unaffected_files


def test_upsert_merges_adopted_data_without_modifying_source_files(
    spark, frame, tmp_path
):
    export_dir = str(tmp_path / "export")
    frame(*INITIAL_ROWS).write.parquet(export_dir)
    table = Table(spark, str(tmp_path / "table"), "day")
    table.adopt(export_dir, SCHEMA)
    assert collect_sorted_rows(table.read(TUESDAY)) == INITIAL_ROWS[2:]
    table.upsert(frame(("c", FRIDAY, 9)), ["key"])
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS[:2], ("c", FRIDAY, 9)]
    assert (
        table.is_grouped()
        and collect_sorted_rows(spark.read.parquet(export_dir)) == INITIAL_ROWS
    )


def test_schema_change_migrates_existing_rows(spark, table):
    new_schema = "day DATE, key STRING, value DOUBLE, note STRING"
    table.upsert(
        create_local_df(spark, [(MONDAY, "a", 1.5, "new")], new_schema), ["key"]
    )
    stored_df = spark.read.option("mergeSchema", True).parquet(
        *table.read().inputFiles()
    )
    assert stored_df.schema == to_struct_type(new_schema)
    assert collect_sorted_rows(stored_df.drop("day")) == [
        ("a", 1.5, "new"),
        ("b", 2.0, None),
        ("c", 3.0, None),
    ]

    table.append(create_local_df(spark, [], "key STRING, day DATE"))
    assert collect_sorted_rows(table.read()) == [row[:2] for row in INITIAL_ROWS]


def test_schema_changes_are_detected_by_name_and_type(spark):
    old_schema = to_struct_type("a INT, b INT, c INT NOT NULL")
    new_schema = to_struct_type("c INT, b DATE, d INT")
    assert SchemaChange.between(old_schema, new_schema) == SchemaChange(
        ("d",), ("a",), ("b",)
    )


def test_read_raises_until_table_is_created(spark, tmp_path):
    table = Table(spark, str(tmp_path / "nothing"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create_if_missing(SCHEMA)
    assert table.read().schema == to_struct_type(SCHEMA)
