"""Score document toxicity per category with a classifier chain.

The chain is fitted on a bounded sample of labelled documents. It keeps only predictive words as
features, so scoring is a single pass over the corpus without a shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.llm.batches import NOT_ALPHANUMERIC, Words, run_starts, iter_text_blocks
from quakehouse.llm.classifier_chain import Link, Presence, fit_chain, predict_chain
from quakehouse.llm.corpus import encode_texts
from quakehouse.operators.reuse import store

# Keywords used to assign a toxicity category to texts that are labelled toxic.
CATEGORY_KEYWORDS = {
    "insult": (
        "idiot",
        "stupid",
        "moron",
        "fool",
        "dumb",
        "imbecile",
        "loser",
        "clown",
        "jerk",
    ),
    "contempt": (
        "worthless",
        "pathetic",
        "disgusting",
        "trash",
        "garbage",
        "scum",
        "vermin",
    ),
    "threat": ("kill", "murder", "strangle", "stab", "shoot", "hurt"),
}

# A long word's prefix is also a feature, so the model generalizes to inflections and compounds.
_STEM_BYTES = 6


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits, in labelled documents (never truncated) and total bytes of text."""

    max_documents: int = 10_000
    max_bytes: int = 1 << 25
    folds: int = 4


@dataclass(frozen=True)
class ToxicityChain:
    """One classifier per category over a small ``vocabulary``, with its out-of-fold accuracy."""

    categories: tuple[str, ...]
    vocabulary: pa.Array
    links: list[Link]
    accuracy: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_cols: Sequence[str] = ("toxic",),
        category_keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
        limits: SampleLimits = SampleLimits(),
    ) -> "ToxicityChain":
        """Fit the categories in ``category_keywords``, then the binary ``label_cols``, in order.

        ``category_keywords`` derives weak labels where fine-grained annotations are unavailable:
        a text belongs to a category if its last label is positive and it contains one of that
        category's keywords. Pass an empty mapping to train on annotated labels only.

        A null label excludes the text from that classifier, and duplicate labels resolve to their
        maximum. Texts are deduplicated to prevent leakage across folds. A category with no
        positive examples, as with empty input, is never predicted.
        """
        sample = _sample_labelled_texts(docs, labels, label_cols, limits)
        features, vocabulary = _build_word_presence(sample)
        annotations = np.column_stack(
            [sample[f"label_{i}"].to_numpy() for i in range(len(label_cols))]
        )
        weak_labels = [
            annotations[:, -1] * features.has_any(_positions(keywords, vocabulary))
            for keywords in category_keywords.values()
        ]
        targets = np.column_stack([*weak_labels, annotations])
        links, oof_probabilities = fit_chain(
            features, targets, sample["hash"].to_numpy() % limits.folds
        )

        categories = (*category_keywords, *label_cols)
        num_correct = ((oof_probabilities > 0.5) == targets).sum(axis=0)
        accuracy = num_correct / np.maximum(np.isfinite(targets).sum(axis=0), 1)
        used_word_ids = np.unique(np.concatenate([link.words for link in links]))
        links = [
            replace(link, words=np.searchsorted(used_word_ids, link.words))
            for link in links
        ]
        return cls(
            categories,
            vocabulary.take(used_word_ids),
            links,
            dict(zip(categories, accuracy.tolist())),
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each document's ``doc_id``, a ``p_<category>`` per category, and a ``toxic`` flag.

        ``toxic`` is true if the last category's probability exceeds ``threshold``. Features are
        not normalized by text length. Null and empty texts have no words, and identical texts get
        identical scores. Other columns are ignored, and empty input returns no rows. See
        ``corpus.deduplicate_by_doc_id`` for how null or duplicate document ids are handled.
        """
        score_cols = [f"p_{category}" for category in self.categories]

        def predict_partition(batches):
            for block in iter_text_blocks(batches):
                doc_indices, words = _extract_words_and_stems(block["text"])
                word_ids = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
                pairs = _distinct_pairs(
                    doc_indices[word_ids >= 0], word_ids[word_ids >= 0]
                )
                features = Presence(*pairs, block.num_rows, len(self.vocabulary))
                probabilities = predict_chain(self.links, features).T
                yield pa.record_batch(
                    [block["doc_id"], *probabilities], ["doc_id", *score_cols]
                )

        schema = ", ".join(
            ["doc_id LONG", *[f"`{name}` DOUBLE" for name in score_cols]]
        )
        scored = encode_texts(docs).mapInArrow(predict_partition, schema)
        return scored.withColumn("toxic", F.col(f"`{score_cols[-1]}`") > threshold)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], limits: SampleLimits
) -> pa.Table:
    """Sample distinct labelled texts by hash, up to the document and byte limits."""
    label_aggs = [
        F.max((F.col(name).cast("int") > 0).cast("double")).alias(f"label_{i}")
        for i, name in enumerate(label_cols)
    ]
    sampled_labels = (
        labels.where(F.coalesce(*label_cols).isNotNull())
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(*label_aggs)
        .orderBy(F.xxhash64("doc_id"))
        .limit(limits.max_documents)
    )
    texts = encode_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    materialized = store(
        texts.withColumns({"hash": F.xxhash64("text"), "size": F.length("text")})
    )
    within_limit = (
        materialized.rows.groupBy("hash", "size")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("bytes", F.sum("size").over(Window.orderBy("hash")))
        .where(F.col("bytes") <= limits.max_bytes)
    )
    sample = materialized.rows.join(
        F.broadcast(within_limit.select("doc_id")), "doc_id"
    ).toArrow()
    materialized.discard()
    return sample.sort_by("hash")


def _build_word_presence(sample: pa.Table) -> tuple[Presence, pa.Array]:
    """Build the sample's binary document-term matrix and the vocabulary that indexes it."""
    index_chunks = [np.zeros(0, np.int32)]
    word_chunks = [pa.array([], pa.binary())]
    num_rows = 0
    for block in iter_text_blocks(sample.to_batches()):
        doc_indices, words = _extract_words_and_stems(block["text"])
        encoded = words.dictionary_encode()
        doc_indices, word_ids = _distinct_pairs(doc_indices, encoded.indices.to_numpy())
        index_chunks.append(doc_indices + num_rows)
        word_chunks.append(encoded.dictionary.take(word_ids))
        num_rows += block.num_rows
    encoded = pa.concat_arrays(word_chunks).dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    return (
        Presence(np.concatenate(index_chunks), word_ids, num_rows, len(vocabulary)),
        vocabulary,
    )


def _extract_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract all words and the stems of long words, as ``(document indices, terms)``."""
    words = Words.of(texts, NOT_ALPHANUMERIC)
    doc_indices = words.owners
    is_long = words.stops - words.starts > _STEM_BYTES
    stems = pc.binary_slice(words.values.filter(is_long), 0, _STEM_BYTES)
    return np.concatenate((doc_indices, doc_indices[is_long])), pa.concat_arrays(
        [words.values, stems]
    )


def _distinct_pairs(
    doc_indices: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(doc_indices << 32 | word_ids)
    pairs = pairs[run_starts(pairs)]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _positions(words: Sequence[str], vocabulary: pa.Array) -> np.ndarray:
    mask = pc.is_in(
        vocabulary, pa.array([word.encode() for word in words], pa.binary())
    )
    return np.flatnonzero(mask.to_numpy(zero_copy_only=False))
