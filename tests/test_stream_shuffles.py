"""Tests for the number of shuffles per streaming micro-batch."""

from pyspark.sql import functions as F

from quakehouse.session import session_settings
from quakehouse.streaming import events, landing
from tests.archives import archive
from tests.builders import collect_sorted_rows


def test_new_record_detection_shuffles_batch_once(spark, tmp_path, monkeypatch, capsys):
    original_materialize = landing.materialize
    plans = []

    def spy_materialize(df, *args):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_materialize(df, *args)

    monkeypatch.setattr(landing, "materialize", spy_materialize)
    records_df = archive(spark, tmp_path)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        state = landing.replay_as_stream(
            records_df, F.col("delivery_id"), events.track_latest_state, 2
        )
    assert "LeftAnti" in plans[-1] and plans[-1].count("Exchange") == 2
    totals_df = state.read().groupBy("first_magnitude", "magnitude", "records").count()
    assert collect_sorted_rows(totals_df) == [(1.0, 3.0, 3, 200)]
