"""Hash key checks for aliases (one event, many keys) and collisions (one key, many events)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.parsing import event_identity, event_key
from quakehouse.operators.frames import create_local_df
from quakehouse.operators.joins import salted_join
from quakehouse.operators.reuse import materialize


def deduplication_order() -> Column:
    """Return a sort key that ranks the canonical record first: latest ingestion, then event ID."""
    return F.struct((-F.unix_micros("ingestion_time")).alias("age"), "event_id")


def key_aliases(events: DataFrame) -> DataFrame:
    """Map keys with the same parsed time and coordinates to a canonical key."""
    join_keys = ["event_datetime", "latitude", "longitude"]
    df = materialize(events.select("event_id", "ingestion_time", *join_keys)).dropna(
        subset=join_keys
    )
    duplicate_groups_df = (
        df.groupBy(*join_keys)
        .agg(
            F.min(deduplication_order())["event_id"].alias("canonical_event_id"),
            F.count("*").alias("group_size"),
        )
        .where(F.col("group_size") > 1)
    )
    return salted_join(df, duplicate_groups_df, join_keys, spread_by="event_id").select(
        "event_id", "canonical_event_id", "group_size"
    )


def count_key_collisions(
    df: DataFrame, lengths: Sequence[int] = (4, 6, 8, 12, 16)
) -> DataFrame:
    """Compute exact key collision counts for distinct events at each key length, in hex digits.

    Keys that collide at any length share the shortest prefix, so one shuffle covers all lengths.
    """
    identities_df = (
        df.select(event_identity("datetime_text", "coordinates").alias("identity"))
        .dropna()
        .distinct()
    )
    counts_df = (
        identities_df.select(event_key("identity", max(lengths)).alias("key"))
        .withColumn("shortest", F.substring("key", 1, min(lengths)))
        .repartition("shortest")
        .withColumn("key_length", F.explode(F.lit(list(lengths))))
        .groupBy("shortest", "key_length", F.left("key", "key_length"))
        .agg(F.count("*").alias("sharers"))
        .select("key_length", "sharers")
    )
    zero_counts_df = create_local_df(
        df.sparkSession, [(n, 0) for n in lengths], counts_df.schema
    )
    return (
        counts_df.union(zero_counts_df)
        .groupBy("key_length")
        .agg(
            F.sum("sharers").alias("identities"),
            F.count_if(F.col("sharers") > 0).alias("distinct_keys"),
            F.count_if(F.col("sharers") > 1).alias("colliding_keys"),
        )
        .withColumn("lost_events", F.col("identities") - F.col("distinct_keys"))
    )
