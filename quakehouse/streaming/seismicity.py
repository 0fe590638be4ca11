"""Streaming detection of swarms and aftershocks from raw events that may arrive out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.analytics.areas import assign_grid_cells
from quakehouse.functions.classes import is_major
from quakehouse.functions.geo import CELL
from quakehouse.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    period_index,
    add_micros,
    utc_date,
)
from quakehouse.models.staging import filter_valid_events, to_staging
from quakehouse.operators.proximity import ProximityBounds, to_points, proximity_join
from quakehouse.operators.reuse import materialize
from quakehouse.sources.table import Table
from quakehouse.streaming.landing import process_available_batches

WATCH_BOUNDS = ProximityBounds(km=50.0, earliest=1, latest=6 * HOUR)


def track_sessions(
    raw: DataFrame, folder: str, cells_per_degree: int = 2, gap: int = 2 * HOUR
) -> Table:
    """Maintain a table of sessions per grid cell, with consecutive events at most ``gap`` apart.

    Spark's session windows emit a session only after the watermark closes it, and then drop late
    events. Instead, sessions are stored as intervals and merged with those of each micro-batch.
    Only day partitions whose sessions extend close to an event in the batch are read.
    """
    sessions = Table(
        raw.sparkSession, f"{folder}/sessions", "session_start", ["session_end"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Events in one gap-length period share a session, so pre-aggregate to one row per cell
        # and period.
        new_intervals = (
            batch_df.groupBy(*CELL, period_index("event_datetime", gap).alias("period"))
            .agg(
                F.min("event_datetime").alias("session_start"),
                F.max("event_datetime").alias("session_end"),
                F.count("*").alias("events"),
                F.max("magnitude").alias("max_magnitude"),
            )
            .drop("period")
        )
        sessions.create_if_missing(new_intervals.schema)
        time_bounds = batch_df.groupBy(*CELL).agg(
            add_micros(F.min("event_datetime"), -gap).alias("earliest"),
            add_micros(F.max("event_datetime"), gap).alias("latest"),
        )
        affected_sessions = (
            sessions.read_spanning(
                _get_days_within_margin(sessions, batch_df, gap), "session_end"
            )
            .join(time_bounds, list(CELL))
            .where("session_end >= earliest AND session_start <= latest")
        )
        days = sessions.days_of(
            new_intervals.union(affected_sessions.select(*new_intervals.columns))
        )
        sessions.replace_days(
            days,
            _merge_intervals(sessions.read_days(days).union(new_intervals), gap),
            batch_id,
        )

    events = assign_grid_cells(to_staging(raw), cells_per_degree)
    process_available_batches(
        events.select(*CELL, "event_datetime", "magnitude"), folder, process_batch
    )
    return sessions


def filter_swarms(sessions: DataFrame, min_events: int = 3) -> DataFrame:
    """Return the sessions with enough events to count as a swarm, including open sessions."""
    return sessions.where(F.col("events") >= min_events)


def watch_aftershocks(
    raw: DataFrame,
    folder: str,
    reach: ProximityBounds = WATCH_BOUNDS,
    min_magnitude: float = 4.0,
) -> Table:
    """Pair major earthquakes with nearby followers of at least ``min_magnitude``.

    Each pair is appended once both events have arrived. Previously seen events are stored in a
    table partitioned by day, and each micro-batch is joined with only the nearby partitions.
    """
    output_table = Table(raw.sparkSession, f"{folder}/aftershock_watch")
    state_table = Table(raw.sparkSession, f"{folder}/watched_events", "event_datetime")
    is_major_event = is_major(F.col("magnitude"))
    meets_min_magnitude = F.col("magnitude") >= min_magnitude
    mainshock = F.col("origin")
    follower = F.col("neighbour")
    delay = micros_between(mainshock["event_datetime"], follower["event_datetime"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.create_if_missing(batch_df.schema)
        existing_df = state_table.read_days(
            _get_days_within_margin(
                state_table, batch_df, max(-reach.earliest, reach.latest)
            )
        )
        new_df = materialize(
            batch_df.distinct().join(existing_df, "event_id", "left_anti")
        )
        new_mainshock_pairs = proximity_join(
            new_df.where(is_major_event),
            existing_df.union(new_df).where(meets_min_magnitude),
            reach,
        )
        existing_mainshock_pairs = proximity_join(
            existing_df.where(is_major_event), new_df.where(meets_min_magnitude), reach
        )
        pairs = new_mainshock_pairs.union(existing_mainshock_pairs).select(
            mainshock["event_id"].alias("mainshock_id"),
            follower["event_id"].alias("follower_id"),
            follower["magnitude"].alias("follower_magnitude"),
            (delay / SECOND).alias("seconds_after"),
            (follower["magnitude"] > mainshock["magnitude"]).alias("is_larger"),
        )
        output_table.append(pairs, batch_id)
        state_table.append(new_df, batch_id)

    process_available_batches(
        to_points(filter_valid_events(to_staging(raw)), "magnitude").where(
            is_major_event | meets_min_magnitude
        ),
        folder,
        process_batch,
    )
    return output_table


def _get_days_within_margin(table: Table, events: DataFrame, margin: int) -> set[str]:
    """Return the day partitions within ``margin`` microseconds of any event."""
    start_date, end_date = (
        utc_date(add_micros("event_datetime", offset)) for offset in (-margin, margin)
    )
    days_df = events.withColumn(
        "day", F.explode(F.sequence(F.unix_date(start_date), F.unix_date(end_date)))
    )
    return table.days_of(
        days_df.select(F.date_from_unix_date("day").alias(table.day_column))
    )


def _merge_intervals(intervals: DataFrame, gap: int) -> DataFrame:
    """Merge the intervals in each cell that overlap or are at most ``gap`` apart."""
    cell_window = Window.partitionBy(*CELL).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = micros_between(max_previous_end, "session_start") <= gap
    return (
        intervals.withColumn("opens", F.when(continues_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(cell_window))
        .groupBy(*CELL, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.max("max_magnitude").alias("max_magnitude"),
        )
        .drop("session_no")
    )
