"""Partition sizing by row count, for steps that hold an entire partition in memory.

Spark sizes tasks by compressed bytes, but repetitive feed text is many times larger in memory.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Config key and default for the number of rows that one task should sort or hash in memory.
ROWS_IN_MEMORY_SETTING = "spark.quakehouse.rowsInMemory"
ROWS_IN_MEMORY = 300_000


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], max_total_rows: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``max_total_rows``, unless one suffices.

    A later aggregation or window on those keys needs no further shuffle. Keys should not be skewed.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(max_total_rows / _get_max_rows_in_memory(spark))
    if num_partitions <= 1:
        return df
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def split_oversized_partitions(scan_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split a scan's partitions across several tasks by key hash if any partition is oversized.

    Each task rereads its input partition, so nothing is shuffled and skewed keys still benefit from
    map-side aggregation. Each pass costs a scan, so tasks may hold twice the usual number of rows.
    """
    max_partition_rows = (
        scan_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        or 0
    )
    num_passes = math.ceil(
        max_partition_rows / (2 * _get_max_rows_in_memory(scan_df.sparkSession))
    )
    if num_passes <= 1:
        return scan_df
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_passes))
    return reduce(
        DataFrame.union, [scan_df.where(bucket == i) for i in range(num_passes)]
    )


def _get_max_rows_in_memory(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_IN_MEMORY_SETTING, str(ROWS_IN_MEMORY)))
