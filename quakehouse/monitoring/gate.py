"""Quality gate for batches of landed polls, so that a run can fail when its sources are down."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.times import hour_start
from quakehouse.sources import polls


def evaluate_hourly_polls(polls_df: DataFrame) -> DataFrame:
    """Evaluate each UTC hour's polls, both across all feeds (scope ``all``) and per feed.

    The verdict is ``down`` if every poll failed, ``unusable`` if none is usable (empty or loaded),
    ``partial`` if only some are, and ``ok`` otherwise. The last two pass. Polls are deduplicated.
    """
    outcome = F.col("outcome")
    usable_count = F.col("usable_polls")
    total_count = F.col("polls")
    verdict = (
        F.when(F.col("failed_polls") == total_count, "down")
        .when(usable_count == 0, "unusable")
        .when(usable_count < total_count, "partial")
        .otherwise("ok")
    )
    return (
        polls.with_outcome(polls_df)
        .select(
            "poll_id", "feed_id", hour_start("polled_at").alias("batch_hour"), "outcome"
        )
        .distinct()
        .groupingSets(
            [("batch_hour",), ("batch_hour", "feed_id")], "batch_hour", "feed_id"
        )
        .agg(
            F.count("*").alias("polls"),
            F.count_if(outcome == polls.FAILED).alias("failed_polls"),
            F.count_if(outcome.isin(*polls.USABLE_OUTCOMES)).alias("usable_polls"),
        )
        .select(
            "batch_hour",
            F.coalesce(F.col("feed_id").cast("string"), F.lit("all")).alias("scope"),
            "polls",
            "failed_polls",
            "usable_polls",
            verdict.alias("verdict"),
            (usable_count > 0).alias("passed"),
        )
    )
