"""Test suffix arrays and substring deduplication against brute-force references."""

from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quakehouse.llm.__main__ import main
from quakehouse.llm.substring_dedup import deduplicate_substrings
from quakehouse.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    make_dirty_documents,
)


def compute_expected_dedup(texts: dict, length: int) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = True
            seen.add(data[start : start + length])
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id] = (
            len(data),
            list(zip(boundaries[::2], boundaries[1::2])),
            retained_bytes,
        )
    return results


def run_substring_dedup(docs, **options) -> dict:
    rows = collect_by_doc_id(deduplicate_substrings(docs, **options))
    return {
        i: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for i, row in rows.items()
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=80), st.integers(1, 4)
)
def test_suffix_and_lcp_arrays_match_brute_force(symbols, repeats):
    text = bytes(symbols) * repeats
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])
    ]
    assert permuted_lcp_array(data, order)[order].tolist() == [0, *expected_lcp]


def test_handles_edge_case_long_and_duplicate_documents(spark):
    passage = generate_text(1)
    long_text = generate_text(2, 25_000)
    ascii_text = generate_text(3).replace("ñ", "n")
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        generate_text(4) + passage + generate_text(5) + passage,
        long_text + long_text[60_000:70_000],
        "z" * 150_000,
        f"<{ascii_text[:99]}> [{ascii_text[200:300]}]",
        f"({ascii_text[:99]}) |{ascii_text[200:300]}|",
        ascii_text[320:380],
        ascii_text[380:],
        ascii_text[320:],
    ]
    texts = {7 * i - 30: text for i, text in enumerate(texts)}
    assert run_substring_dedup(
        make_dirty_documents(documents(spark, texts))
    ) == compute_expected_dedup(texts, 100)


@pytest.mark.parametrize("length", [1, 12])
def test_splitting_skewed_anchor_groups_preserves_results(spark, length):
    rng = Random(length)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randint(0, 90))) for doc_id in range(60)
    }
    actual = run_substring_dedup(documents(spark, texts), length=length, max_group=3)
    assert actual == compute_expected_dedup(texts, length)


def test_cli_drops_partial_utf8_characters(spark, tmp_path):
    # In UTF-8, é shares its last byte with © and its first byte with è.
    passage = generate_text(1)
    texts = {0: f"é{passage}é", 1: f"a©{passage}èz", 2: passage, 3: None}
    assert compute_expected_dedup(texts, 100)[1][2] == b"a\xc2\xa8z"
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    main(["repeats", "--dataset", str(tmp_path), "--output", f"{tmp_path}/out"], spark)
    rows = collect_by_doc_id(spark.read.parquet(f"{tmp_path}/out"))
    assert [rows[doc_id].text for doc_id in texts] == [texts[0], "az", "", ""]
    assert rows[1].removed == [(1, rows[1].n_bytes - 1)]
