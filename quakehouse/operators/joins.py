"""Joins that choose a strategy based on data size and key skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.operators.reuse import materialize
from quakehouse.operators.skew import MAX_BROADCAST_ROWS, find_skewed_keys


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    max_rows: int = MAX_BROADCAST_ROWS,
    at_most: int | None = None,
) -> DataFrame:
    """Left-join a narrow lookup table: broadcast it up to ``max_rows``, else use a salted join.

    Pass a known upper bound on the table's row count as ``at_most`` to skip counting it.
    """
    if (lookup_df.count() if at_most is None else at_most) <= max_rows:
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return salted_join(materialize(df), lookup_df, keys, spread_by, how="left")


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches in ``other_df``.

    The keys are broadcast as a bounded-size Bloom filter, so ``df`` is not shuffled. Possible
    matches still need an exact join; a saturated filter only adds false positives to them.
    The keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(MAX_BROADCAST_ROWS))
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    one = F.lit(1).cast("bigint")
    bitmask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_filter_df = materialize(
        other_df.groupBy(word_index.alias("_slot")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    probed_df = df.join(
        F.broadcast(bloom_filter_df), word_index == F.col("_slot"), "left"
    )
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return tuple(
        probed_df.where(condition).drop("_slot", "_bits")
        for condition in (~may_match, may_match)
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    rows_per_task: int | None = None,
) -> DataFrame:
    """Run an inner or left equi-join, salting skewed ``left_df`` keys to spread them across tasks.

    Skew detection adds a scan of ``left_df``, so it should be materialized or cheap to compute.
    """
    salted_df, replicated_df, join_keys = salt_join_inputs(
        left_df, right_df, keys, spread_by, rows_per_task
    )
    return salted_df.join(replicated_df, join_keys, how).drop("_salt")


def salt_join_inputs(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    rows_per_task: int | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and the join keys, adding ``_salt`` if ``left_df`` has skewed keys.

    Rows with a skewed key are salted by a hash of ``spread_by``, which is deterministic across
    task retries. Matching rows in ``right_df`` are replicated to every salt bucket.
    """
    skewed_keys_df = find_skewed_keys(left_df, keys, rows_per_task)
    if skewed_keys_df is None:
        return left_df, right_df, list(keys)
    num_buckets = F.coalesce("_shares", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_keys_df, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_shares")
        )

    salted_df = with_salt(
        left_df, F.pmod(F.xxhash64(spread_by), num_buckets).cast("int")
    )
    replicated_df = with_salt(
        right_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df, replicated_df, [*keys, "_salt"]
