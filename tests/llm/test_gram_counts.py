"""Tests for bucketed n-gram counts and the split of the tree between broadcast and join."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quakehouse.llm.gram_counts import count_grams_by_bucket, aggregate_gram_counts
from quakehouse.llm.grams import Stream
from quakehouse.llm.language_model import LanguageModel, TreeSettings
from tests.llm.samples import documents


@pytest.mark.parametrize("colliding", [False, True])
def test_aggregated_counts_are_exact_regardless_of_hash_collisions(spark, colliding):
    # The words are synthetic, and one is intentionally invalid UTF-8.
    words = Random(0).choices([b"a", b"b", b"ab", b"\xff\x00", b"c"], k=400)
    stream = Stream.of(pa.array(words))
    if colliding:
        stream = Stream(stream.words, stream.codes, np.zeros(len(words), np.uint64))
    batches = [
        count_grams_by_bucket(stream, starts, 3, 4)
        for starts in np.split(np.arange(398), [0, 150])
    ]
    counts_df = aggregate_gram_counts(
        spark.createDataFrame(pa.Table.from_batches(batches)), 4, min_count=3
    )
    expected_counts = Counter(
        b" ".join(words[start : start + 3]) for start in range(398)
    )
    assert dict(counts_df.collect()) == {
        gram: n for gram, n in expected_counts.items() if n >= 3
    }
    assert all(batch.num_rows <= 4 for batch in batches)


def test_ngrams_that_fit_in_broadcast_are_not_joined(spark):
    texts = ["filler " * 5_000, *["salt and pepper"] * 60]
    model = LanguageModel.fit(
        documents(spark, texts), TreeSettings(max_depth=1, min_share=0.02)
    )
    assert model.tail.count == 0 and b"pepper" in model.frequent.to_pylist()
