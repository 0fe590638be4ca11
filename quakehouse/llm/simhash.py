"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Documents are first deduplicated by fingerprint. The 64 bits are then split into blocks: similar
fingerprints match on all but a few blocks, so they share at least one bucket. Each bucket is
self-joined using a binary trie, and each task emits only a spanning set of edges.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quakehouse.llm.batches import run_starts, iter_text_blocks, rebatch_by_key
from quakehouse.llm.corpus import encode_texts
from quakehouse.llm.hamming_trie import BinaryTries
from quakehouse.operators.graphs import connected_components
from quakehouse.operators.joins import lookup_join
from quakehouse.operators.reuse import materialize, store
from quakehouse.operators.skew import find_skewed_keys

HASH_SEED = 42

_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")
_TARGET_BUCKET_SIZE = 256
_TRIE_BATCH_SIZE = 20_000


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each component is
    labelled with its smallest id. Null and empty texts have fingerprint zero, which is matched like
    any other; identical texts always share a component. Long texts are not truncated. Other columns
    are ignored, empty input returns no rows, and null or duplicate ids are handled as in
    ``corpus.deduplicate_by_doc_id``.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    groups = store(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("size")
        )
    )
    edges = (
        _assign_buckets(
            groups.rows.drop("size"), bucket_masks(groups.count, max_distance)
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(
            partial(_find_spanning_edges, max_distance=max_distance), "a LONG, b LONG"
        )
    )
    duplicate_components = materialize(
        groups.rows.join(connected_components(edges), "node", "left")
        .where((F.col("size") > 1) | (F.col("component") < F.col("node")))
        .select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    )
    groups.discard()
    return lookup_join(
        fingerprints, duplicate_components, ["fingerprint"], spread_by="doc_id"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each document's ``doc_id`` and SimHash ``fingerprint``.

    A fingerprint bit is set if it is set in over half of the shingle hashes. Text is split on
    whitespace, with ASCII letters lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle, and repeated shingles count each time.
    """

    def fingerprint_batches(batches):
        for block in iter_text_blocks(batches):
            fingerprints = [
                _fingerprint(text, shingle_words) for text in block["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    return encode_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id LONG, fingerprint LONG"
    )


def bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks so that any pair within ``max_distance`` matches under at least one.

    Larger inputs get masks with more bits, which keeps buckets small at the cost of more masks.
    The choice of masks does not affect which pairs are found.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be at least 0 and below 32")
    for blocks_per_mask in range(1, 5):
        n_blocks = max_distance + blocks_per_mask
        if n_fingerprints <= _TARGET_BUCKET_SIZE << 64 * blocks_per_mask // n_blocks:
            break
    bits = [1 << bit for bit in range(63)] + [-1 << 63]
    block_masks = [sum(bits[block::n_blocks]) for block in range(n_blocks)]
    return [sum(subset) for subset in combinations(block_masks, blocks_per_mask)]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        n_shingles += len(hashes)
    majority = 2 * bit_counts > n_shingles
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles one chunk at a time to limit memory use on long texts."""
    words, n_words = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        chunk_words = chunk[0].lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk_words
        n_words += len(chunk_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if 0 < n_words < shingle_words:
        yield [b" ".join(words)]


def _assign_buckets(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Assign each fingerprint to one ``bucket`` per mask.

    Skewed buckets are salted, and each pair of salts gets its own bucket so no match is missed.
    """
    masked = fingerprints.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<long>"))
    )
    bucket_key = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    bucketed = masked.select(bucket_key.alias("bucket"), "fingerprint", "node")
    skewed_keys = find_skewed_keys(bucketed, ["bucket"])
    if skewed_keys is None:
        return bucketed
    n_salts = F.coalesce("_shares", F.lit(1)).cast("long")
    salt = F.pmod(F.xxhash64("fingerprint"), n_salts)
    other_salts = F.array_remove(
        F.sequence(F.lit(0), F.greatest(n_salts - 1, F.lit(1))), salt
    )
    paired = bucketed.join(skewed_keys, "bucket", "left").withColumn(
        "other", F.explode(other_salts)
    )
    pair_key = F.xxhash64("bucket", F.least(salt, "other"), F.greatest(salt, "other"))
    return paired.select(pair_key.alias("bucket"), "fingerprint", "node")


def _find_spanning_edges(batches, max_distance: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket", _TRIE_BATCH_SIZE):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        tries = BinaryTries(fingerprints, run_starts(batch["bucket"].to_numpy()))
        nodes = batch["node"].to_numpy()
        roots = nodes[tries.leaders(max_distance)]
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
