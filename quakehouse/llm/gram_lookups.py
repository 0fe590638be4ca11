"""Sum each document's n-gram values from a lookup table that is too large to broadcast.

A join would store and shuffle one row per occurrence, several times the size of the text. Instead,
each block of documents sends one compressed payload of n-grams to each bucket of the table and
receives one payload of sums. Hashes only determine the bucket; lookups compare the actual n-grams.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.llm.batches import block_ranges, lengths_to_offsets, run_starts
from quakehouse.llm.gram_counts import PACKED_GRAMS_SCHEMA, unpack_grams, pack_grams
from quakehouse.llm.grams import assign_buckets, gram_hashes

# A block is keyed by its first doc_id. Its ``is_own`` payload holds the sums that need no lookup.
REQUESTS_SCHEMA = f"{PACKED_GRAMS_SCHEMA}, block LONG, is_own BOOLEAN"

_REQUESTS_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "n_grams": pa.int64(),
        "n_bytes": pa.int64(),
        "content": pa.binary(),
        "block": pa.int64(),
        "is_own": pa.bool_(),
    }
)
_ID, _SUM = np.dtype("<i8"), np.dtype("<f8")


def requests(
    doc_ids: np.ndarray,
    local_sums: np.ndarray,
    doc_indices: np.ndarray,
    grams: pa.Array,
    hashes: np.ndarray,
    buckets: int,
) -> pa.RecordBatch:
    """Build a block's lookup requests. ``doc_indices`` maps each n-gram to its ``doc_ids`` index.

    ``local_sums`` has one row per value column of the lookup table and one column per document.
    """
    block_id = int(doc_ids[0])
    bucket_ids = assign_buckets(hashes, buckets)
    # Sorting makes a document's repeated n-grams adjacent, so they compress very well.
    order = np.lexsort((hashes, doc_indices, bucket_ids))
    bucket_ids = bucket_ids[order]
    gram_doc_ids = doc_ids[doc_indices[order]]
    deltas = _delta_encode(gram_doc_ids)
    bucket_starts = run_starts(bucket_ids)
    deltas[bucket_starts] = gram_doc_ids[bucket_starts]
    lookup_requests = pack_grams(bucket_ids, deltas, grams.take(order))
    payloads = [payload | {"is_own": False} for payload in lookup_requests.to_pylist()]
    payloads.append(
        _pack_sums(doc_ids, local_sums) | {"bucket": block_id % buckets, "is_own": True}
    )
    return pa.RecordBatch.from_pylist(
        [payload | {"block": block_id} for payload in payloads], _REQUESTS_ARROW_SCHEMA
    )


def summed_lookups(sent: DataFrame, table: DataFrame, buckets: int) -> DataFrame:
    """Return each ``doc_id`` with its local sums plus the values looked up for its n-grams.

    ``table`` has a ``gram`` column followed by double value columns. ``gram`` need not be unique.
    """
    value_cols = table.columns[1:]

    def add_bucket_column(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_ids = assign_buckets(gram_hashes(batch["gram"]), buckets)
            yield batch.append_column("bucket", pa.array(bucket_ids))

    def resolve_bucket(payloads: pa.Table, entries: pa.Table) -> pa.Table:
        responses = payloads.filter(pc.field("is_own")).to_pylist()
        if entries.num_rows:
            responses.extend(
                _resolve_lookups(
                    payloads.filter(~pc.field("is_own")), entries, value_cols
                )
            )
        return pa.Table.from_pylist(responses, _REQUESTS_ARROW_SCHEMA)

    def aggregate_block(responses: pa.Table) -> pa.Table:
        # A fixed summation order gives identical texts bit-identical floating-point sums.
        payloads = responses.sort_by(
            [("is_own", "descending"), ("bucket", "ascending")]
        ).to_pylist()
        ids, sums = zip(*map(_unpack_sums, payloads))
        doc_ids, doc_indices = np.unique(np.concatenate(ids), return_inverse=True)
        totals = [np.bincount(doc_indices, values) for values in np.hstack(sums)]
        return pa.table([doc_ids, *totals], ["doc_id", *value_cols])

    def repartition_and_group(df: DataFrame, key: str):
        return df.repartition(buckets, key).groupBy(key)

    entries_df = table.mapInArrow(
        add_bucket_column, f"{table.schema.toDDL()}, bucket LONG"
    )
    cogrouped = repartition_and_group(sent, "bucket").cogroup(
        repartition_and_group(entries_df, "bucket")
    )
    by_block = repartition_and_group(
        cogrouped.applyInArrow(resolve_bucket, REQUESTS_SCHEMA), "block"
    )
    output_schema = ", ".join(
        ["doc_id LONG", *[f"{name} DOUBLE" for name in value_cols]]
    )
    # A retried task may choose different block boundaries, so a document can appear in two blocks.
    by_document = by_block.applyInArrow(aggregate_block, output_schema).groupBy(
        "doc_id"
    )
    return by_document.agg(*[F.sum(name).alias(name) for name in value_cols])


def _resolve_lookups(
    lookup_requests: pa.Table, entries: pa.Table, value_cols: Sequence[str]
) -> Iterator[dict]:
    """Yield per-document sums for each request with a match, decompressing only a few at a time."""
    lookup_table = entries.group_by("gram", use_threads=False).aggregate(
        [(n, "sum") for n in value_cols]
    )
    values = np.stack([lookup_table[f"{name}_sum"].to_numpy() for name in value_cols])
    for start, stop in block_ranges(
        lengths_to_offsets(lookup_requests["n_bytes"].to_numpy())
    ):
        payloads = lookup_requests.slice(start, stop - start).to_pylist()
        deltas, grams = zip(*[unpack_grams(payload, _ID) for payload in payloads])
        lookup_indices = (
            pc.index_in(pa.concat_arrays(grams), lookup_table["gram"])
            .fill_null(-1)
            .to_numpy()
        )
        indices_by_payload = np.split(
            lookup_indices, np.cumsum([payload["n_grams"] for payload in payloads])
        )
        for payload, doc_ids, indices in zip(
            payloads, map(np.cumsum, deltas), indices_by_payload
        ):
            doc_ids = doc_ids[indices >= 0]
            indices = indices[indices >= 0]
            if len(indices):
                doc_starts = run_starts(doc_ids)
                sums = np.add.reduceat(values[:, indices], doc_starts, axis=1)
                yield payload | _pack_sums(doc_ids[doc_starts], sums)


def _delta_encode(doc_ids: np.ndarray) -> np.ndarray:
    """Return the differences between consecutive ids, which compress far better than raw ids."""
    return np.diff(doc_ids, prepend=0).astype(_ID)


def _pack_sums(doc_ids: np.ndarray, sums: np.ndarray) -> dict:
    content = _delta_encode(doc_ids).tobytes() + sums.astype(_SUM).tobytes()
    compressed = pa.compress(content, "zstd", asbytes=True)
    return {"n_grams": len(doc_ids), "n_bytes": len(content), "content": compressed}


def _unpack_sums(parcel: dict) -> tuple[np.ndarray, np.ndarray]:
    content = pa.decompress(parcel["content"], parcel["n_bytes"], "zstd", asbytes=True)
    doc_ids = np.frombuffer(content, _ID, parcel["n_grams"]).cumsum()
    return doc_ids, np.frombuffer(content, _SUM, offset=doc_ids.nbytes).reshape(
        -1, len(doc_ids)
    )
