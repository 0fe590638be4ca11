"""Test SimHash fingerprints, the trie self-join and clustering against an all-pairs reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quakehouse.llm.hamming_trie import BinaryTries
from quakehouse.llm.simhash import bucket_masks, near_duplicates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    make_dirty_documents,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_expected_representatives(
    fingerprints: list[int], max_distance: int
) -> list[int]:
    roots = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            roots[a] != roots[b]
            and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return roots


def assert_groups(docs, texts: list) -> None:
    fingerprints = list(map(plain_fingerprint, texts))
    rows = collect_by_doc_id(near_duplicates(docs))
    actual = {i: (row.fingerprint % 2**64, row.component_id) for i, row in rows.items()}
    assert actual == dict(
        enumerate(zip(fingerprints, compute_expected_representatives(fingerprints, 4)))
    )


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_trie_join_matches_brute_force(distance):
    rng = Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = sorted(set(fingerprints))
    tries = BinaryTries(np.array(fingerprints, np.uint64), np.array([0]))
    assert tries.leaders(distance).tolist() == compute_expected_representatives(
        fingerprints, distance
    )


def test_clusters_dense_fingerprints_without_enumerating_pairs():
    tries = BinaryTries(np.arange(1 << 15, dtype=np.uint64), np.array([0]))
    assert not tries.leaders(4).any()


@pytest.mark.parametrize("count", [0, 10**7, 10**11])
def test_similar_fingerprints_share_a_bucket_at_any_corpus_size(count):
    rng, masks = Random(0), bucket_masks(count, 4)
    for _ in range(2_000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flip_mask & mask for mask in masks)


def test_handles_edge_case_long_and_duplicate_documents(spark):
    long_text = generate_text(1, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2),
        generate_text(2).replace("a", "A"),
        long_text,
        long_text + " more",
        generate_text(3),
    ]
    assert_groups(make_dirty_documents(documents(spark, texts)), texts)


def test_handles_transitive_matches_and_skewed_buckets(spark, many_partitions):
    words = generate_text(1, 700).split()
    texts = [" ".join(words[start : start + 500]) for start in range(0, 120, 2)]
    assert_groups(documents(spark, texts), texts)
