"""Tests for the suffix tree's distributions, context pruning and scoring of held-out texts."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from quakehouse.llm.language_model import LanguageModel, TreeSettings
from quakehouse.llm.suffix_tree import END, RARE
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    make_dirty_documents,
)


def generate_patterned_text(seed: int) -> str:
    """Generate text in which only the word after ``and`` depends on a two-word context."""
    phrases = ["salt and pepper", "bread and butter", "x", "y", "z"]
    return " ".join(Random(seed).choices(phrases, k=80)) + f" rare{seed}"


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        documents(spark, [generate_patterned_text(seed) for seed in range(100)])
    )


def get_next_word_probabilities(model: LanguageModel, *context: bytes) -> dict:
    vocabulary = model.frequent.to_pylist()
    root_probs = model.tree.levels[0].probabilities
    history = [END, *map(vocabulary.index, context)]
    unigram_probs = {**dict(enumerate(root_probs)), RARE: 1 - root_probs.sum()}
    return {
        vocabulary[symbol] if symbol != RARE else None: probability
        * 10 ** model.tree.gains(np.array([*history, symbol]))[-1]
        for symbol, probability in unigram_probs.items()
    }


@pytest.mark.parametrize(
    "context", ["", "x", "and", "salt and", "x y", "y bread and", "and and"]
)
def test_every_state_has_a_smoothed_distribution(model, context):
    probabilities = get_next_word_probabilities(
        model, *context.encode().split()
    ).values()
    assert sum(probabilities) == pytest.approx(1) and min(probabilities) > 0


def test_retains_only_contexts_that_diverge_from_parent(model):
    assert get_next_word_probabilities(model, b"and")[b"pepper"] == pytest.approx(
        0.5, abs=0.05
    )
    assert get_next_word_probabilities(model, b"salt", b"and")[b"pepper"] > 0.99
    assert get_next_word_probabilities(
        model, b"x", b"y"
    ) == get_next_word_probabilities(model, b"z", b"y")
    assert [int(level.retained.sum()) for level in model.tree.levels[2:]] == [2, 0]


def test_held_out_text_scores_above_baseline_and_shuffled_text_below(spark, model):
    words = generate_patterned_text(500).split()
    shuffled = " ".join(Random(0).sample(words, len(words)))
    rows = collect_by_doc_id(
        model.score(documents(spark, [" ".join(words), shuffled, "rare3 unseen"]))
    )
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert (
        rows[0].score > 0.6 * rows[0].base_score and rows[1].score < rows[1].base_score
    )
    assert (rows[2].n_tokens, rows[2].n_known) == (3, 2)


def test_handles_edge_case_long_and_duplicate_rows(spark, many_partitions):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), "one"]
    tokens = [[*(text or "").encode().lower().split(), b" "] for text in texts]
    vocabulary, counts = np.unique(
        np.array(sum(tokens, []), object), return_counts=True
    )
    smoothed_total = counts.sum() + 0.1 * (len(vocabulary) + 1)
    log_probs = dict(zip(vocabulary, np.log10((counts + 0.1) / smoothed_total)))

    docs = make_dirty_documents(documents(spark, texts))
    rows = collect_by_doc_id(
        LanguageModel.fit(docs, TreeSettings(max_depth=1)).score(docs)
    )
    assert len(rows) == len(texts)
    for doc_id, doc_tokens in enumerate(tokens):
        assert rows[doc_id].n_tokens == rows[doc_id].n_known == len(doc_tokens)
        assert rows[doc_id].base_score == pytest.approx(
            sum(map(log_probs.get, doc_tokens))
        )
        assert -math.inf < rows[doc_id].score < 0


def compute_expected_gains(
    train_texts: list[str], eval_texts: list[str]
) -> list[float]:
    """Compute each text's gain over its base score, using the full tree with default settings."""

    def extract_ngrams(text: str) -> list[list[tuple]]:
        words = ("", *text.split(), "")
        end_positions = range(1, len(words))
        return [
            [words[end - depth : end + 1] for depth in range(min(end, 3) + 1)]
            for end in end_positions
        ]

    counts = Counter(
        gram for text in train_texts for grams in extract_ngrams(text) for gram in grams
    )
    unigram_counts = [count for gram, count in counts.items() if len(gram) == 1]
    counts[()], smoothed_total = sum(unigram_counts), sum(unigram_counts) + 0.1 * (
        len(unigram_counts) + 1
    )
    grams_by_context = defaultdict(list)
    retained_contexts = set()
    for gram, count in counts.items():
        if len(gram) > 1 and count >= 5 and counts[gram[:-1]] >= 50:
            grams_by_context[gram[:-1]].append(gram)
    for context, grams in grams_by_context.items():
        context_counts, parent_counts = (
            [counts[gram[start:]] for gram in grams] for start in (0, 1)
        )
        context_total, parent_total = counts[context], counts[context[1:]]
        count_pairs = zip(
            [*context_counts, context_total - sum(context_counts)],
            [*parent_counts, parent_total - sum(parent_counts)],
        )
        g_statistic = 2 * sum(
            a * math.log(a / context_total * parent_total / b)
            for a, b in count_pairs
            if a
        )
        if g_statistic > len(grams) * math.log(context_total):
            retained_contexts.update(context[start:] for start in range(len(context)))

    def compute_probability(gram: tuple) -> float:
        context = gram[:-1]
        if context not in retained_contexts:
            return (
                compute_probability(gram[1:])
                if context
                else (counts[gram] + 0.1) / smoothed_total
            )
        if gram in grams_by_context[context]:
            return (counts[gram] - 0.75) / counts[context]
        context_mass, parent_mass = (
            sum(compute_probability(g[start:]) for g in grams_by_context[context])
            for start in (0, 1)
        )
        return (1 - context_mass) / (1 - parent_mass) * compute_probability(gram[1:])

    return [
        sum(
            math.log10(compute_probability(grams[-1]) / compute_probability(grams[0]))
            for grams in extract_ngrams(text)
        )
        for text in eval_texts
    ]


@pytest.mark.parametrize("min_share", [1e-6, 0.02, 1.0])
def test_scores_use_full_tree_regardless_of_broadcast_size(
    spark, many_partitions, min_share
):
    train_texts = [
        generate_patterned_text(seed) + " seldom seen closing words" * (seed < 60)
        for seed in range(100)
    ]
    train_texts += [""] * 6
    eval_texts = [
        *train_texts[55:65],
        "",
        "seldom seen closing words",
        "seldom unseen salt and butter and",
    ]
    model = LanguageModel.fit(
        documents(spark, train_texts), TreeSettings(min_share=min_share)
    )
    rows = collect_by_doc_id(model.score(documents(spark, eval_texts)))
    gains = [
        rows[doc_id].score - rows[doc_id].base_score
        for doc_id in range(len(eval_texts))
    ]
    assert gains == pytest.approx(
        compute_expected_gains(train_texts, eval_texts), abs=1e-8
    )
    assert all(len(level.keys) <= 1 / min_share for level in model.tree.levels)
