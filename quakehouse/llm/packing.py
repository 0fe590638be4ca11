"""Pack documents into training sequences by best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, into full-length pieces and one remainder.
Documents are hash-partitioned into pools of bounded size, each with a representative length
distribution, and each pool is tokenized and packed independently. Texts are shuffled once; token
ids are never shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.llm.batches import binary_array, lengths_to_offsets
from quakehouse.llm.corpus import encode_texts
from quakehouse.llm.tokenizing import ID_TYPE, broadcast_encoder

_PIECES_SCHEMA = (
    "doc_id LONG, start LONG, length LONG, doc_tokens LONG, "
    "sequence_id LONG, offset LONG, ids BINARY"
)

# Per-row overhead, so that empty documents also count toward the pool size.
_ROW_BYTES = 64


class CapacityTree:
    """A segment tree that indexes and counts open bins by their remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, bin_id: int, free_space: int) -> None:
        """Add an open bin with ``free_space`` remaining."""
        self._windows[free_space].append(bin_id)
        self._adjust(free_space, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` as ``(bin_id, free_space)``, or None if none fits."""
        node = self._leaves + length
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._counts[2 * node])
        free_space = node - self._leaves
        self._adjust(free_space, -1)
        return self._windows[free_space].pop(), free_space

    def _adjust(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._counts[node] += delta
            node >>= 1


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin and offset within it. Ties in length are broken by input order."""
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    tree, n_bins = CapacityTree(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for piece_index, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = tree.take_tightest(length) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[piece_index], offsets[piece_index] = bin_id, capacity - free_space
        if free_space > length:
            tree.add(bin_id, free_space - length)
    return bin_ids, offsets


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    end_id: int = 1,
    pool_bytes: int = 1 << 23,
) -> DataFrame:
    """Tokenize and pack documents, assigning each token, including ``end_id``, to exactly one piece.

    A piece has its ``doc_id``, its ``start`` in that document, its ``length``, the document's
    ``doc_tokens``, its ``sequence_id``, its ``offset`` in that sequence, and its ``ids`` as
    little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive. The result
    depends on ``pool_bytes``, but not on how the input is partitioned or ordered.

    Null or empty text encodes to just ``end_id``, and duplicate texts are each packed. Ties in
    length are broken by ``doc_id``. Other columns are ignored, empty input returns no rows, and
    null or duplicate document ids are handled as in ``corpus.deduplicate_by_doc_id``.
    """
    texts = encode_texts(docs)
    total_bytes = texts.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 1
    n_pools = math.ceil(total_bytes / pool_bytes)
    pooled_texts = texts.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id"), F.lit(n_pools)).cast("int")
    )
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def pack_pool(pool_docs: pa.Table) -> pa.Table:
        pool_docs = pool_docs.sort_by("doc_id")
        token_ids, doc_tokens = encoder.value.encode(
            pool_docs["text"].combine_chunks(), end_id
        )
        n_pieces = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(doc_tokens)), n_pieces)
        starts = (
            np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
        ) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        bin_ids, offsets = best_fit_decreasing(lengths, capacity)
        return pa.table(
            {
                "doc_id": pool_docs["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": (pool_docs["pool"][0].as_py() << 32) + bin_ids,
                "offset": offsets,
                "ids": binary_array(
                    token_ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
                ),
            }
        )

    # Pools are similar in size, so round-robin assignment causes less skew than hash partitioning.
    n_partitions = min(
        n_pools, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        pooled_texts.repartitionById(n_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``n_tokens``, ``n_padding``, piece ``offsets`` and ``ids`` for each ``sequence_id``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "members"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    n_padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    pad_hex = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little").hex())
    token_ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        n_padding.alias("n_padding"),
        F.col("members.offset").alias("offsets"),
        F.concat(token_ids, F.unhex(F.repeat(pad_hex, n_padding.cast("int")))).alias(
            "ids"
        ),
    )
