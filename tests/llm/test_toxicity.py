"""Test the toxicity classifier chain on held-out documents. The insults are synthetic test data."""

from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from quakehouse.llm.classifier_chain import Presence, fit_chain, predict_chain
from quakehouse.llm.corpus import read_table
from quakehouse.llm.toxicity import SampleLimits, ToxicityChain
from quakehouse.operators.frames import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    make_dirty_documents,
)

LABELS_SCHEMA = "doc_id LONG, toxic INT"


def test_precision_and_recall_on_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    chain = ToxicityChain.fit(docs, labels.where(~is_held_out))
    ground_truth_df = labels.where(is_held_out).select(
        "doc_id", (F.col("toxic") == 1).alias("truth")
    )
    rows = chain.score(docs).join(ground_truth_df, "doc_id").collect()
    true_positives = sum(row.toxic and row.truth for row in rows)
    assert true_positives >= 0.85 * sum(row.truth for row in rows) > 0
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)


def test_out_of_fold_accuracy_with_thousands_of_labels(spark, sample_dir):
    large_dataset_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs, labels = (
        read_table(spark, large_dataset_dir, name) for name in ("documents", "labels")
    )
    assert ToxicityChain.fit(docs, labels).accuracy["toxic"] > 0.97


def test_downstream_classifiers_train_on_out_of_fold_predictions():
    rng = np.random.default_rng(0)
    matrix = rng.random((600, 30)) < 0.1
    features = Presence(*np.nonzero(matrix), *matrix.shape)
    folds = np.arange(600) % 3
    first_label = matrix[:, :4].any(axis=1)
    labels = np.column_stack([first_label, first_label | matrix[:, 4]]).astype(float)
    classifiers, oof_predictions = fit_chain(features, labels, folds)
    assert classifiers[1].weights[-2] > 3

    labels[folds == 0, 0] = 1 - labels[folds == 0, 0]
    assert (
        fit_chain(features, labels, folds)[1][folds == 0, 0]
        == oof_predictions[folds == 0, 0]
    ).all()


def test_scores_categories_for_edge_case_long_and_duplicate_documents(spark):
    suffixes = ["", "", " you IDIOT!", " worthless."]
    texts = [generate_text(i, 20) + suffixes[i % 4] for i in range(80)]
    texts += [generate_text(100, 30_000) + suffixes[2], suffixes[3], *EDGE_CASE_TEXTS]
    labels = [(i, int(i % 4 > 1)) for i in range(80)] * 2 + [
        (82, 0),
        (83, None),
        (None, 1),
    ]
    docs = make_dirty_documents(documents(spark, texts))
    chain = ToxicityChain.fit(
        docs, create_local_df(spark, labels, LABELS_SCHEMA), limits=SampleLimits(70)
    )
    rows = collect_by_doc_id(chain.score(docs))
    assert len(rows) == len(texts)
    assert rows[80].toxic and rows[80].p_insult > 0.5 > rows[80].p_contempt
    assert rows[81].toxic and rows[81].p_contempt > 0.5 > max(
        rows[81].p_insult, rows[81].p_threat
    )
    assert not any(rows[i].toxic for i in range(82, len(texts)))


def test_predicts_non_toxic_without_training_labels(spark):
    docs = documents(spark, ["you idiot"])
    assert (
        not ToxicityChain.fit(docs, create_local_df(spark, [], LABELS_SCHEMA))
        .score(docs)
        .first()
        .toxic
    )


def test_selects_all_predictive_words_in_large_vocabulary():
    n_words, n_toxic, n_texts = 600, 4_800, 20_000
    toxic_indices = np.arange(n_toxic)
    features = Presence(toxic_indices, toxic_indices // 8, n_texts, n_words)
    labels = np.arange(n_texts) < n_toxic
    classifiers, _ = fit_chain(
        features, labels[:, None].astype(float), np.arange(n_texts) % 4
    )
    assert len(classifiers[0].words) == n_words
    assert ((predict_chain(classifiers, features)[:, 0] > 0.5) == labels).all()
