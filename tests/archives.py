"""Helpers to build a synthetic single-partition archive and inspect partition sizes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse import schemas
from quakehouse.operators.frames import to_struct_type, create_local_df
from tests.builders import NOON

SMALL_TASK_SETTINGS = {"spark.quakehouse.rowsInMemory": "100"}


def archive(spark: SparkSession, folder) -> DataFrame:
    """Build an archive of three deliveries of the same 200 events, with the last duplicated."""
    schema = to_struct_type(schemas.FEED_RECORDS)
    records = [
        {
            "delivery_id": delivery_id,
            "record_pos": position,
            "feed_id": 1,
            "ingestion_time": NOON + timedelta(hours=delivery_id),
            "source_file": "made up",
            "datetime_text": NOON.isoformat(),
            "coordinates": f"-7.{position},110.3",
            "magnitude_text": str(delivery_id),
        }
        for delivery_id in (1, 2, 3, 3)
        for position in range(200)
    ]
    rows = [[record.get(name) for name in schema.names] for record in records]
    create_local_df(spark, rows, schema).coalesce(1).write.parquet(f"{folder}/archive")
    return spark.read.parquet(f"{folder}/archive")


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return partition_ids.value_counts().field("counts").to_pylist()
