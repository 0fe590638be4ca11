"""Build a probabilistic suffix tree in Spark tables, so it does not have to fit on one machine.

Each level has one row per ``gram``, with its ``count``, its ``context``, its relative frequency
within that context (``share``), and the smoothed relative frequency (``probability``).
"""

import sys
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.llm.grams import gram_prefix, gram_suffix
from quakehouse.operators.joins import salted_join
from quakehouse.operators.reuse import MaterializedStep, store

_DISCOUNT = 0.75


def build_next_level(
    counts: DataFrame,
    contexts: DataFrame,
    parent_level: DataFrame,
    depth: int,
    **metrics: Column
) -> MaterializedStep:
    """Materialize the counted n-grams that extend one of the ``contexts`` of ``parent_level``."""
    contexts = contexts.select(
        F.col("gram").alias("context"), F.col("count").alias("seen")
    )
    suffixes = parent_level.select(
        F.col("gram").alias("suffix"),
        F.col("share").alias("parent_share"),
        F.col("probability").alias("parent_probability"),
    )
    counts = counts.withColumn("context", gram_prefix("gram", depth))
    extensions = store(salted_join(counts, contexts, ["context"], spread_by="gram"))
    grams = extensions.rows.withColumns(
        {
            "suffix": gram_suffix("gram", depth),
            "share": F.col("count") / F.col("seen"),
            "probability": (F.col("count") - _DISCOUNT) / F.col("seen"),
        }
    )
    grams = salted_join(grams, suffixes, ["suffix"], spread_by="gram")
    level = store(grams.drop("suffix"), **metrics)
    extensions.discard()
    return level


def prune_states(levels: Sequence[DataFrame], penalty: float) -> DataFrame:
    """Return each retained ``context`` and its ``backoff`` weight to the parent for unseen words.

    A context is retained if its likelihood-ratio statistic (twice its count times the
    Kullback-Leibler divergence from its parent) exceeds ``penalty`` times the log of that count
    times its number of n-grams. All suffixes of a retained context are also retained.
    """

    def remaining_mass(column: str) -> Column:
        return F.greatest(1 - F.sum(column), F.lit(sys.float_info.epsilon))

    share = F.col("share")
    remaining_share = remaining_mass("share")
    context_count = F.col("seen")
    divergence = F.sum(share * F.log(share / F.col("parent_share")))
    divergence += remaining_share * F.log(
        remaining_share / remaining_mass("parent_share")
    )
    complexity = F.count("*") * F.log(F.greatest(context_count, F.lit(2)))
    context_stats = (
        reduce(DataFrame.unionByName, levels[1:])
        .groupBy("context", "seen")
        .agg(
            (2 * context_count * divergence > penalty * complexity).alias("diverges"),
            (
                remaining_mass("probability") / remaining_mass("parent_probability")
            ).alias("backoff"),
        )
    )
    suffixes = F.array(
        *[gram_suffix("context", length) for length in range(1, len(levels))]
    )
    retained = (
        context_stats.where("diverges")
        .select(F.explode(suffixes).alias("context"))
        .distinct()
    )
    return context_stats.join(retained, "context").select("context", "backoff")


def compute_gram_gains(
    levels: Sequence[DataFrame], states: DataFrame, predicate: Column
) -> DataFrame:
    """Compute the log10 probability ``gain`` per occurrence of each ``gram`` matching the predicate.

    Each state applies its backoff weight to the next token. If the state and that token form a
    known n-gram, its gain cancels the backoff and replaces the suffix's probability with its own.
    """
    grams = reduce(DataFrame.unionByName, levels[1:]).where(predicate)
    ratio = F.col("probability") / F.col("parent_probability") / F.col("backoff")
    matched_grams = salted_join(grams, states, ["context"], spread_by="gram")
    contexts = levels[0].where(predicate).select("gram").union(grams.select("gram"))
    backoffs = contexts.join(states.withColumnRenamed("context", "gram"), "gram")
    return (
        matched_grams.select("gram", F.log10(ratio).alias("gain"))
        .union(backoffs.select("gram", F.log10("backoff")))
        .groupBy("gram")
        .agg(F.sum("gain").alias("gain"))
    )
