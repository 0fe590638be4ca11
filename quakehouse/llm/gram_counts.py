"""Exact counts of n-grams, most of which occur only once.

One row per n-gram would be several times the size of the text. Instead, each block's n-grams are
hash-partitioned into buckets, and each bucket is shuffled as a single compressed payload.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quakehouse.llm.batches import run_starts
from quakehouse.llm.grams import Stream, assign_buckets

PACKED_GRAMS_SCHEMA = "bucket LONG, n_grams LONG, n_bytes LONG, content BINARY"

# Words never contain whitespace, so a newline is a safe delimiter between n-grams.
_GRAM_SEPARATOR = b"\n"
_COUNT_DTYPE = np.dtype("<i4")


def count_grams_by_bucket(
    stream: Stream, starts: np.ndarray, length: int, n_buckets: int
) -> pa.RecordBatch:
    """Count the ``length``-word n-grams at ``starts`` and pack them into one payload per bucket."""
    hashes = stream.hashes(length)[starts]
    order = np.argsort(hashes)
    starts, hashes = starts[order], hashes[order]
    # Hashes only sort equal n-grams together; equality is checked on the words themselves.
    is_group_start = np.arange(len(starts)) == 0
    for offset in range(length):
        is_group_start[run_starts(stream.codes[starts + offset])] = True
    group_starts = np.flatnonzero(is_group_start)
    counts = np.diff(group_starts, append=len(starts)).astype(_COUNT_DTYPE)
    return pack_grams(
        assign_buckets(hashes[group_starts], n_buckets),
        counts,
        stream.grams(starts[group_starts], length),
    )


def pack_grams(
    bucket_ids: np.ndarray, values: np.ndarray, grams: pa.Array
) -> pa.RecordBatch:
    """Pack n-grams and their values, already sorted by bucket, into one payload per bucket."""
    bounds = np.append(run_starts(bucket_ids), len(bucket_ids))
    grams_by_bucket = pa.LargeListArray.from_arrays(bounds, grams)
    texts = pc.binary_join(
        grams_by_bucket, pa.scalar(_GRAM_SEPARATOR, grams.type)
    ).to_pylist()
    contents = [
        values[a:b].tobytes() + text for (a, b), text in zip(pairwise(bounds), texts)
    ]
    compressed = [pa.compress(content, "zstd", asbytes=True) for content in contents]
    return pa.record_batch(
        {
            "bucket": bucket_ids[bounds[:-1]],
            "n_grams": np.diff(bounds),
            "n_bytes": pa.array(map(len, contents), pa.int64()),
            "content": pa.array(compressed, pa.binary()),
        }
    )


def unpack_grams(payload: dict, value_dtype: np.dtype) -> tuple[np.ndarray, pa.Array]:
    """Decode the values and n-grams from a payload created by ``pack_grams``."""
    content = pa.decompress(
        payload["content"], payload["n_bytes"], "zstd", asbytes=True
    )
    values = np.frombuffer(content, value_dtype, payload["n_grams"])
    return (
        values,
        pc.split_pattern(
            pa.array([content[values.nbytes :]]), _GRAM_SEPARATOR
        ).flatten(),
    )


def aggregate_gram_counts(
    packed_df: DataFrame, n_buckets: int, min_count: int
) -> DataFrame:
    """Sum ``count`` per ``gram`` across payloads, keeping totals of at least ``min_count``."""

    def unpack_counts(payload: dict) -> pa.Table:
        counts, grams = unpack_grams(payload, _COUNT_DTYPE)
        return pa.table({"gram": grams, "count": counts.astype(np.int64)})

    def aggregate_bucket(payloads: pa.Table) -> pa.Table:
        partial_counts = pa.concat_tables(map(unpack_counts, payloads.to_pylist()))
        sums = partial_counts.group_by("gram", use_threads=False).aggregate(
            [("count", "sum")]
        )
        return sums.rename_columns({"count_sum": "count"}).filter(
            pc.field("count") >= min_count
        )

    by_bucket = packed_df.repartition(n_buckets, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(aggregate_bucket, "gram BINARY, count LONG")
