"""Detection of skewed keys, which have too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.operators.reuse import store

# Config key and default for the maximum number of rows per key that one task should process.
ROWS_PER_TASK_SETTING = "spark.quakehouse.rowsPerTask"
ROWS_PER_TASK = 50_000

# Maximum row count for broadcasting a narrow table.
MAX_BROADCAST_ROWS = 500_000

_SAMPLED_ROWS_PER_TASK = 100


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
) -> DataFrame | None:
    """Return a lookup of skewed keys and their split counts (``_shares``), or ``None`` if no skew.

    Row counts are estimated from a sample to minimize shuffling. The estimates only affect how work
    is distributed: every row is processed either way, with the same result.
    """
    spark = df.sparkSession
    configured_limit = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    rows_per_task = min(rows_per_task or configured_limit, configured_limit)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)

    num_tasks = F.ceil(F.col("count") / (fraction * rows_per_task))
    shuffle_partitions = F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    skewed_keys = store(
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .count()
        .where(num_tasks > 1)
        .select(
            *keys, F.least(num_tasks, shuffle_partitions).cast("int").alias("_shares")
        )
    )
    if not skewed_keys.count:
        skewed_keys.discard()
        return None
    return (
        F.broadcast(skewed_keys.rows)
        if skewed_keys.count <= MAX_BROADCAST_ROWS
        else skewed_keys.rows
    )
