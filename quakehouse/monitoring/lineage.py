"""Lineage checks that trace stored events back to their source snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.models.history import reading
from quakehouse.models.raw import with_typed_values
from quakehouse.operators.frames import latest_by
from quakehouse.operators.joins import lookup_join
from quakehouse.operators.reuse import materialize
from quakehouse.sources import polls, snapshots


def audit_lineage(raw_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Reconcile each stored event with its source snapshot and report the effect of a rebuild.

    ``finding`` is ``no_snapshot``, ``unreadable``, ``not_listed``, ``differs`` or ``confirmed``.
    A rebuild would load the event from ``rebuild_file``. ``on_rebuild`` is ``same``, ``changed``
    or, if there is no such file, ``lost``. Versions are compared by magnitude and depth.
    """
    snapshots_df = materialize(
        snapshots.with_state(snapshots.parse_envelopes(files_df))
        .where(F.col("state") != snapshots.STRAY)
        .select(
            F.col("file_path").alias("source_file"),
            "ingestion_date",
            "state",
            "records",
        )
    )
    records_df = polls.explode_records(
        snapshots_df, "source_file", "ingestion_date", "state"
    )
    accepted_df = (
        with_typed_values(records_df).where("accepted").withColumn("listed", reading())
    )
    event_file_keys = ["event_id", "source_file"]
    versions_df = materialize(
        latest_by(
            accepted_df.select(*event_file_keys, "record_pos", "state", "listed"),
            event_file_keys,
            ["record_pos"],
        )
    )
    loadable_df = versions_df.where(F.col("state") == snapshots.LOADABLE).select(
        "event_id",
        F.col("source_file").alias("rebuild_file"),
        F.col("listed").alias("rebuilt"),
    )

    stored_df = raw_df.select(*event_file_keys, reading().alias("stored"))
    finding = (
        F.when(F.col("state").isNull(), "no_snapshot")
        .when(F.col("state") == snapshots.UNREADABLE, "unreadable")
        .when(F.col("listed").isNull(), "not_listed")
        .when(F.col("listed") != F.col("stored"), "differs")
        .otherwise("confirmed")
    )
    on_rebuild = (
        F.when(F.col("rebuild_file").isNull(), "lost")
        .when(F.col("rebuilt") == F.col("stored"), "same")
        .otherwise("changed")
    )
    return (
        lookup_join(
            stored_df,
            snapshots_df.select("source_file", "state"),
            ["source_file"],
            spread_by="event_id",
        )
        .join(versions_df.select(*event_file_keys, "listed"), event_file_keys, "left")
        .join(
            latest_by(loadable_df, ["event_id"], ["rebuild_file"]), "event_id", "left"
        )
        .select(
            *event_file_keys,
            finding.alias("finding"),
            "rebuild_file",
            on_rebuild.alias("on_rebuild")
        )
    )
