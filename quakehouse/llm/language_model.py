"""Score documents with a probabilistic suffix tree trained on the corpus.

The vocabulary and the tree grow with the corpus, so they are stored as DataFrames. Only a bounded
number of the most frequent words and n-grams are broadcast; the rest use distributed lookups. All
counts are exact and computed over the full training set.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.llm.batches import (
    WHITE_SPACE,
    Words,
    lengths_to_offsets,
    iter_text_blocks,
)
from quakehouse.llm.corpus import encode_texts
from quakehouse.llm.gram_counts import (
    PACKED_GRAMS_SCHEMA,
    count_grams_by_bucket,
    aggregate_gram_counts,
)
from quakehouse.llm.gram_lookups import REQUESTS_SCHEMA, requests, summed_lookups
from quakehouse.llm.grams import END_WORD, GramFilter, Stream, gram_suffix
from quakehouse.llm.suffix_tree import END, RARE, SuffixTree
from quakehouse.llm.tree_tables import (
    compute_gram_gains,
    build_next_level,
    prune_states,
)
from quakehouse.operators.frames import create_local_df
from quakehouse.operators.reuse import MaterializedStep, materialize, store

PSEUDO_COUNT = 0.1

_COMBINED_BLOCKS = 8
_TOKENS_PER_BUCKET = 500_000
_TEXT_BYTES_PER_BUCKET = 1 << 25
_ENTRIES_PER_BUCKET = 100_000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of the suffix tree.

    Contexts have up to ``max_depth`` words. An n-gram is retained if it occurs at least
    ``min_count`` times, regardless of corpus size. A candidate context needs ``context_factor``
    times that count. ``penalty`` scales the divergence test threshold; 1 corresponds to the
    Bayesian information criterion.

    The most frequent n-grams are broadcast instead of looked up: at most ``1 / min_share`` per
    level, including all with at least that share of the tokens. This affects the query plan only,
    not the scores.
    """

    max_depth: int = 3
    min_share: float = 1e-6
    min_count: int = 5
    context_factor: int = 10
    penalty: float = 1.0


@dataclass(frozen=True)
class LanguageModel:
    """A full ``vocabulary`` of ``(word, count)`` rows and a suffix tree split into head and tail.

    The head is the in-memory ``tree`` over the ``frequent`` words, which occur at least
    ``top_count`` times. ``tail`` holds ``(gram, gain)`` for every other n-gram that affects a
    score, each at most ``max_words`` long.

    Text is tokenized by splitting on whitespace, lowercasing A-Z and appending one end token.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    frequent: pa.Array
    tree: SuffixTree
    tail: MaterializedStep
    max_words: int
    top_count: int

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "LanguageModel":
        """Fit the model by counting words, then higher-order n-grams in one pass per order.

        Null text is treated as empty, and duplicate texts are each counted. With no documents,
        every token is unknown and has probability 1. Null or duplicate ids are handled as in
        ``corpus.deduplicate_by_doc_id``.
        """
        texts = encode_texts(docs).select("text")
        partial_counts = texts.mapInArrow(_count_words, "gram BINARY, count LONG")
        vocabulary = store(
            _sum_partial_counts(partial_counts),
            tokens=F.sum("count"),
            **_level_size_aggregates(0, settings),
        )
        n_tokens = vocabulary.totals["tokens"] or 0
        n_types = vocabulary.count
        smoothed_total = _smoothed_total(n_tokens, n_types)
        root = vocabulary.rows.withColumns(
            {
                "share": F.col("count") / max(n_tokens, 1),
                "probability": (F.col("count") + PSEUDO_COUNT) / smoothed_total,
            }
        )
        higher_levels = list(
            _build_levels(texts, root, vocabulary.totals, n_tokens, settings)
        )
        levels = [root, *[level.rows for level in higher_levels]]

        top_count = _min_broadcast_count(levels, n_tokens, settings)
        is_head = (F.col("count") >= top_count) | (F.col("gram") == F.lit(END_WORD))
        if higher_levels:
            states = store(prune_states(levels, settings.penalty))
            tail = store(compute_gram_gains(levels, states.rows, ~is_head))
        else:
            states = store(
                create_local_df(docs.sparkSession, [], "context BINARY, backoff DOUBLE")
            )
            tail = store(
                create_local_df(docs.sparkSession, [], "gram BINARY, gain DOUBLE")
            )
        frequent_words, tree = _collect_tree(
            [level.where(is_head) for level in levels], states.rows
        )
        for step in (*higher_levels, states):
            step.discard()
        word_counts = vocabulary.rows.withColumnRenamed("gram", "word")
        return cls(
            word_counts,
            n_tokens,
            n_types,
            frequent_words,
            tree,
            tail,
            len(levels),
            top_count,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

        Both scores are log10 probabilities of the whole text: ``base_score`` uses only the unigram
        distribution, and ``score`` conditions each token on its longest suffix state. Null or empty
        text is a single end token, and identical texts get the same scores. Other columns are
        ignored, empty input returns no rows, and ids are handled as in ``fit``.
        """
        texts = encode_texts(docs)
        sc = docs.sparkSession.sparkContext
        n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
        n_buckets = sc.defaultParallelism + max(
            n_bytes // _TEXT_BYTES_PER_BUCKET,
            (self.n_types + self.tail.count) // _ENTRIES_PER_BUCKET,
        )
        tail_filter = GramFilter.of(self.tail.rows, self.tail.count)
        unknown_score = math.log10(
            PSEUDO_COUNT / _smoothed_total(self.n_tokens, self.n_types)
        )
        broadcast_model = sc.broadcast(
            (self.frequent, self.tree, tail_filter, self.max_words)
        )
        lookup_requests = texts.mapInArrow(
            lambda batches: _score_frequent(
                batches, *broadcast_model.value, unknown_score, n_buckets
            ),
            REQUESTS_SCHEMA,
        )
        doc_totals = materialize(
            summed_lookups(lookup_requests, self._beyond_top(), n_buckets)
        )
        broadcast_model.destroy()
        return doc_totals.select(
            "doc_id",
            F.col("n_tokens").cast("long"),
            F.col("n_known").cast("long"),
            "base_score",
            (F.col("base_score") + F.col("gain")).alias("score"),
        )

    def _beyond_top(self) -> DataFrame:
        """Build the lookup table of per-occurrence increments for rare words and tail n-grams."""
        rare_words = self.vocabulary.where(F.col("count") < self.top_count).select(
            F.col("word").alias("gram"),
            F.lit(0.0).alias("n_tokens"),
            F.lit(1.0).alias("n_known"),
            F.log10(1 + F.col("count") / PSEUDO_COUNT).alias("base_score"),
        )
        return rare_words.unionByName(self.tail.rows, allowMissingColumns=True).fillna(
            0.0
        )


def _smoothed_total(n_tokens: int, n_types: int) -> float:
    """Return the sum of smoothed counts, including one extra type for all unknown words."""
    return n_tokens + PSEUDO_COUNT * (n_types + 1)


def _min_broadcast_count(
    levels: Sequence[DataFrame], n_tokens: int, settings: TreeSettings
) -> int:
    """Return the lowest count cutoff at which each level and the end token fit the broadcast."""
    threshold = settings.min_count
    share_threshold = math.ceil(settings.min_share * n_tokens)
    if share_threshold <= threshold:
        return threshold
    for level in levels:
        # Safe to collect: there are fewer than sqrt(2 * n_tokens) distinct counts.
        histogram = level.groupBy("count").agg(F.count("*")).collect()
        remaining_slots = 1 / settings.min_share - 1
        for count, n_grams in sorted(histogram, reverse=True):
            remaining_slots -= n_grams
            if remaining_slots < 0:
                threshold = max(threshold, count + 1)
                break
    return min(threshold, share_threshold)


def _is_context(depth: int, settings: TreeSettings) -> Column:
    """Check whether an n-gram is a candidate context. A lone end token marks the start of text."""
    is_frequent = F.col("count") >= settings.context_factor * settings.min_count
    return (
        is_frequent & (gram_suffix("gram", 1) != F.lit(END_WORD))
        if depth
        else is_frequent
    )


def _sum_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum counts that were pre-aggregated within each task."""
    return (
        partial_counts.repartition("gram")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )


def _compute_partial_counts(
    blocks: Iterator[pa.Array], blocks_per_group: int
) -> Iterator[pa.RecordBatch]:
    while block_group := list(islice(blocks, blocks_per_group)):
        counts = pc.value_counts(pa.chunked_array(block_group))
        yield from pa.table(counts.flatten(), ["gram", "count"]).to_batches(1 << 16)


def _count_words(batches) -> Iterator[pa.RecordBatch]:
    def tokenize(block: pa.RecordBatch) -> pa.Array:
        words = Words.of(block["text"], WHITE_SPACE).values
        return pa.concat_arrays([words, pa.repeat(END_WORD, block.num_rows)])

    return _compute_partial_counts(
        map(tokenize, iter_text_blocks(batches)), _COMBINED_BLOCKS
    )


def _level_size_aggregates(depth: int, settings: TreeSettings) -> dict[str, Column]:
    return {
        "n_listed": F.count_if(F.col("count") >= settings.min_count),
        "n_contexts": F.count_if(_is_context(depth, settings)),
    }


def _build_levels(
    texts: DataFrame,
    prev_level: DataFrame,
    prev_sizes: dict,
    n_tokens: int,
    settings: TreeSettings,
) -> Iterator[MaterializedStep]:
    """Yield the non-root levels, stopping early when no contexts or n-grams remain."""
    n_buckets = (
        n_tokens // _TOKENS_PER_BUCKET
        + texts.sparkSession.sparkContext.defaultParallelism
    )
    for depth in range(1, settings.max_depth + 1):
        if not prev_sizes["n_contexts"]:
            return
        contexts = prev_level.where(_is_context(depth - 1, settings))
        suffixes = prev_level.where(F.col("count") >= settings.min_count)
        context_filter = GramFilter.of(contexts, prev_sizes["n_contexts"])
        suffix_filter = GramFilter.of(suffixes, prev_sizes["n_listed"])
        counts = _count_grams(
            texts, context_filter, suffix_filter, depth, n_buckets, settings.min_count
        )
        if not counts.count:
            counts.discard()
            return
        level = build_next_level(
            counts.rows,
            contexts,
            suffixes,
            depth,
            **_level_size_aggregates(depth, settings),
        )
        counts.discard()
        yield level
        prev_level, prev_sizes = level.rows, level.totals


def _count_grams(
    texts: DataFrame,
    contexts: GramFilter,
    suffixes: GramFilter,
    depth: int,
    n_buckets: int,
    min_count: int,
) -> MaterializedStep:
    """Count only n-grams with a retained suffix, since none is more frequent than its suffix."""
    broadcast_filters = texts.sparkSession.sparkContext.broadcast((contexts, suffixes))

    def count_block_grams(block: pa.RecordBatch) -> pa.RecordBatch:
        stream = Stream.of_texts(Words.of(block["text"], WHITE_SPACE))
        hashes = stream.hashes(depth)
        is_context, is_suffix = (
            gram_filter.passes(hashes) for gram_filter in broadcast_filters.value
        )
        starts = np.flatnonzero(is_context[:-1] & is_suffix[1:])
        return count_grams_by_bucket(stream, starts, depth + 1, n_buckets)

    # Most n-grams in a block are distinct, so combining blocks would cost memory for little gain.
    partial_counts = texts.mapInArrow(
        lambda batches: map(count_block_grams, iter_text_blocks(batches)),
        PACKED_GRAMS_SCHEMA,
    )
    gram_counts = store(aggregate_gram_counts(partial_counts, n_buckets, min_count))
    broadcast_filters.destroy()
    return gram_counts


def _collect_tree(
    head_levels: Sequence[DataFrame], states: DataFrame
) -> tuple[pa.Array, SuffixTree]:
    """Collect the head of each level and return its words and an array-backed suffix tree."""

    def collect_level(level: DataFrame) -> pa.Table:
        backoffs = states.withColumnRenamed("context", "gram")
        with_backoffs = level.select("gram", "probability").join(
            backoffs, "gram", "left"
        )
        return with_backoffs.toArrow().sort_by("gram")

    prev_level = collect_level(head_levels[0])
    if not prev_level.num_rows:
        return pa.array([END_WORD]), SuffixTree.root(np.ones(1))
    frequent_words = prev_level["gram"].combine_chunks()
    tree = SuffixTree.root(prev_level["probability"].to_numpy())
    for length, level in enumerate(map(collect_level, head_levels[1:]), start=2):
        words = pc.split_pattern(level["gram"].combine_chunks(), b" ").flatten()
        grams = pc.index_in(words, frequent_words).to_numpy().reshape(-1, length)
        tree = tree.grown(
            grams, level["probability"].to_numpy(), prev_level["backoff"].to_numpy()
        )
        if not level.num_rows:
            break
        prev_level = level
    return frequent_words, tree


def _find_lookup_grams(
    stream: Stream, is_rare: np.ndarray, tail_filter: GramFilter, max_words: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the end positions, bytes and hashes of rare words and candidate tail n-grams."""
    end_positions, grams, hashes = [], [], []
    for length in range(1, max_words + 1):
        gram_hashes = stream.hashes(length)
        starts = np.flatnonzero(
            is_rare if length == 1 else tail_filter.passes(gram_hashes)
        )
        end_positions.append(starts + length - 1)
        grams.append(stream.grams(starts, length))
        hashes.append(gram_hashes[starts])
    return (
        np.concatenate(end_positions),
        pa.concat_arrays(grams),
        np.concatenate(hashes),
    )


def _encode_tokens(stream: Stream, frequent_words: pa.Array) -> np.ndarray:
    """Map tokens to indices in ``frequent_words``, hashing the stream's smaller vocabulary."""
    codes = pc.index_in(frequent_words, stream.words).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(codes >= 0)
    symbols = np.full(len(stream.words), RARE, np.int32)
    symbols[codes[matched_indices]] = matched_indices
    return symbols[stream.codes]


def _score_frequent(
    batches,
    frequent_words: pa.Array,
    tree: SuffixTree,
    tail_filter: GramFilter,
    max_words: int,
    unknown_score: float,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Score with the broadcast tree, treating rare words as unknown; emit lookups for the rest."""
    root_scores = np.append(np.log10(tree.levels[0].probabilities), unknown_score)
    for block in iter_text_blocks(batches):
        words = Words.of(block["text"], WHITE_SPACE)
        stream = Stream.of_texts(words)
        symbols = _encode_tokens(stream, frequent_words)
        n_tokens = np.diff(words.bounds) + 1
        doc_starts = lengths_to_offsets(n_tokens)[:-1] + 1
        is_rare = symbols == RARE
        partial_sums = np.stack(
            [
                n_tokens,
                np.add.reduceat(~is_rare, doc_starts, dtype=np.int64),
                np.add.reduceat(root_scores[symbols], doc_starts),
                np.add.reduceat(tree.gains(symbols), doc_starts),
            ]
        )
        end_positions, grams, hashes = _find_lookup_grams(
            stream, is_rare, tail_filter, max_words
        )
        doc_indices = np.searchsorted(doc_starts, end_positions, side="right") - 1
        yield requests(
            block["doc_id"].to_numpy(),
            partial_sums,
            doc_indices,
            grams,
            hashes,
            n_buckets,
        )
