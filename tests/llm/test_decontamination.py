"""Tests for the suffix automaton and benchmark decontamination, checked against brute force."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quakehouse.llm.decontamination import MatchThresholds, find_contamination
from quakehouse.llm.suffix_automaton import WindowFinder
from quakehouse.operators.frames import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    make_dirty_documents,
)

ITEMS_SCHEMA = "item_id LONG, text STRING"
tokens = st.lists(st.integers(0, 2), min_size=1, max_size=25)


def tokenize_words(text: str | None) -> tuple:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def compute_expected_hits(text: str | None, items: list) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        width = min(len(item), 10)
        windows = {
            item[start : start + width] for start in range(len(item) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if words[start : start + width] in windows:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(tokens, st.integers(1, 6)), max_size=5), tokens)
def test_automaton_finds_all_matching_windows(item_specs, stream):
    items = [
        (name, item, min(width, len(item)))
        for name, (item, width) in enumerate(item_specs)
    ]
    finder = WindowFinder(items)
    matches = {
        (start, end, name)
        for start, end, window, _ in finder.occurrences(stream)
        for name in finder.names[window]
    }
    assert matches == {
        (start, start + width, name)
        for name, item, width in items
        for item_start in range(len(item) - width + 1)
        for start in range(len(stream))
        if stream[start : start + width] == item[item_start : item_start + width]
    }


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_handles_edge_case_long_and_duplicate_rows(spark, block_bytes):
    first_text = generate_text(1, 30)
    second_text = generate_text(2, 30)
    items = [
        (10, first_text),
        (9, first_text),
        (9, second_text),
        (9, second_text),
        (None, generate_text(3, 12)),
    ]
    items += [(4, "two, words"), (5, None), (6, "?!"), (7, "été")]
    texts = [
        *EDGE_CASE_TEXTS,
        f"Before. {first_text.replace(' ', ' -- ').replace('a', 'A')}! After",
        " ".join(second_text.split()[3:12]),
        " ".join(second_text.split()[3:13]),
        f"{generate_text(4, 30_000)} {generate_text(3, 12)} {second_text}",
    ]
    docs = make_dirty_documents(documents(spark, texts))
    benchmark = create_local_df(spark, items, ITEMS_SCHEMA)
    rows = collect_by_doc_id(
        find_contamination(docs, benchmark, MatchThresholds(block_bytes=block_bytes))
    )
    actual = {
        doc_id: (row.n_words, row.n_hit, row.item_ids) for doc_id, row in rows.items()
    }
    assert actual == {
        doc_id: compute_expected_hits(text, items) for doc_id, text in enumerate(texts)
    }
    contaminated_row = rows[len(EDGE_CASE_TEXTS)]
    assert (contaminated_row.cleaned_text, contaminated_row.longest_match) == (
        "Before. ! After",
        30,
    )
    assert all(
        row.cleaned_text == texts[doc_id]
        for doc_id, row in rows.items()
        if not row.n_hit
    )


def test_coverage_threshold_detects_partial_match_of_short_item(spark):
    benchmark = create_local_df(spark, [(1, "a b c d e f g h")], ITEMS_SCHEMA)
    docs = documents(spark, ["x b c d e f g y", "x b c d e f y"])
    rows = collect_by_doc_id(
        find_contamination(docs, benchmark, MatchThresholds(coverage=0.75))
    )
    assert (rows[0].cleaned_text, rows[1].n_hit) == ("x  y", 0)


def test_empty_benchmark_produces_no_matches(spark):
    (row,) = find_contamination(
        documents(spark, ["a b"]), create_local_df(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])
