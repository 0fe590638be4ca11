"""Tests for lookups of words and n-grams that do not fit in the broadcast."""

import numpy as np
import pyarrow as pa
import pytest

from quakehouse.llm import language_model
from quakehouse.llm.grams import assign_buckets, gram_hashes
from quakehouse.llm.language_model import LanguageModel, TreeSettings
from tests.llm.samples import collect_by_doc_id, documents
from tests.llm.test_language_model import (
    generate_patterned_text,
    compute_expected_gains,
)

TEXTS = [generate_patterned_text(seed) for seed in range(40)]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model that broadcasts only the end-of-document token."""
    return LanguageModel.fit(
        documents(spark, TEXTS).coalesce(1), TreeSettings(min_share=1.0)
    )


def test_lookups_are_batched_into_few_small_payloads(spark, model, monkeypatch):
    original_lookup = language_model.summed_lookups
    payload_sizes = []

    def spy_on_lookup(requests_df, table, num_buckets):
        payload_sizes.extend(len(row.content) for row in requests_df.collect())
        assert len(payload_sizes) <= num_buckets + 1
        return original_lookup(requests_df, table, num_buckets)

    monkeypatch.setattr(language_model, "summed_lookups", spy_on_lookup)
    eval_texts = [
        *TEXTS,
        TEXTS[0],
        "",
        "rare3 unseen rare3",
        "salt and pepper " * 5_000,
    ]
    rows = collect_by_doc_id(model.score(documents(spark, eval_texts).coalesce(1)))
    assert 0 < sum(payload_sizes) < sum(map(len, eval_texts)) / 4
    gains = [
        rows[doc_id].score - rows[doc_id].base_score
        for doc_id in range(len(eval_texts))
    ]
    assert gains == pytest.approx(compute_expected_gains(TEXTS, eval_texts), abs=1e-7)
    assert rows[0].score == rows[40].score
    assert [(rows[doc_id].n_tokens, rows[doc_id].n_known) for doc_id in (41, 42)] == [
        (1, 1),
        (4, 3),
    ]


def test_handles_empty_scoring_or_training_data(spark, model):
    docs = documents(spark, ["some words"])
    assert model.score(docs.limit(0)).count() == 0
    (row,) = LanguageModel.fit(docs.limit(0)).score(docs).collect()
    assert (row.n_tokens, row.score) == (3, 0)


def test_hash_depends_on_all_ngram_bytes_and_ignores_adjacent_values():
    grams = [b"", b" ", b"\0", b"\0\0", b"a b", b"b a", b"x" * 8, b"x" * 16]
    grams += [b"a-long-shared-start-%d-and-a-shared-end" % i for i in range(8_000)]
    hashes = gram_hashes(pa.array(grams))
    assert (
        len(set(hashes)) == len(grams)
        and np.bincount(assign_buckets(hashes, 8)).max() < 1_200
    )
    assert gram_hashes(pa.array(grams[::-1])[3:]).tolist() == hashes[::-1][3:].tolist()
