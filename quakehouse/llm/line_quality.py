"""Remove per-host boilerplate lines and reject documents with too little content left.

Uses only built-in Spark expressions. Counting lines shuffles only their hashes; the full text is
shuffled only if the cleaned text is selected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.llm.corpus import deduplicate_by_doc_id, pack_row
from quakehouse.operators.joins import lookup_join
from quakehouse.operators.reuse import (
    MaterializedStep,
    with_pushdown_barrier,
    materialize,
    store,
)

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"

# Detect near-duplicates by line prefix, since scattered edits change most long lines.
_PREFIX_WORDS = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate removal and document rejection.

    A line is removed if it occurs in more than ``max_line_documents`` of a host's distinct
    documents and in more than ``max_line_share`` of them. Above ``line_ceiling`` documents the
    share is ignored, unless the line is content shared by a group of near-duplicates.

    A document needs at least ``min_words``, both before and after removal. At most
    ``max_repeat_percent`` of its words may fall in repeated windows of ``window_words`` words, and
    at most ``max_removed_percent`` may be removed as boilerplate.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    max_removed_percent: int = 70
    line_ceiling: int = 10


def evaluate_document_quality(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics, remove per-host boilerplate and flag the documents to keep.

    Returns ``doc_id``, the metrics from ``add_text_metrics``, ``base_failed`` (too short or too
    repetitive before cleaning), ``n_removed_lines``, ``n_removed_words``, ``kept``,
    ``cleaned_text``, and the input row, nested in the ``document`` struct to avoid name collisions.

    Lines are compared after lowercasing, collapsing whitespace and normalizing numbers; blank lines
    are preserved. A line counts once per document, and identical texts from a host count as one, so
    a text is not rejected for having many duplicates. Each duplicate still gets its own row.

    Null hosts are grouped together. Null and empty texts have no words and are rejected, and long
    texts are not truncated. Empty input returns no rows, and null or duplicate ids are handled as
    in ``corpus.deduplicate_by_doc_id``.
    """
    docs = deduplicate_by_doc_id(docs)
    texts = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64(host_col).alias("host"),
        pack_row(docs).alias("document"),
    )
    with_metrics = add_text_metrics(texts, limits.window_words)
    # A shuffle hash join built on the narrow side avoids sorting the texts.
    with_boilerplate = with_metrics.join(
        _find_boilerplate(texts, limits).hint("shuffle_hash"), "doc_id", "left"
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce("removed_words", F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    too_many_removed = _loses_too_many_words(n_words, n_removed, limits)
    return with_boilerplate.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~too_many_removed).alias("kept"),
        F.coalesce(F.array_size("removed_lines"), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        n_removed.alias("n_removed_words"),
        _remove_lines(F.col("document.text"), F.col("removed_lines")).alias(
            "cleaned_text"
        ),
        "document",
    )


def add_text_metrics(texts: DataFrame, window_words: int) -> DataFrame:
    """Add metrics computed from the ``text`` column alone, which must be non-null.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines equal to an earlier one) and ``n_repeat_words`` (words in repeated windows).
    """
    tokenized = with_pushdown_barrier(
        texts,
        words=_words(F.col("text")),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words"), window_words),
    }
    return tokenized.select(
        *texts.columns,
        *[value.cast("long").alias(name) for name, value in metrics.items()]
    )


def _loses_too_many_words(
    n_words: Column, n_removed: Column, limits: QualityThresholds
) -> Column:
    is_too_short = n_words - n_removed < limits.min_words
    return is_too_short | (100 * n_removed > limits.max_removed_percent * n_words)


def _find_boilerplate(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return ``removed_lines`` (positions) and ``removed_words`` per document with boilerplate."""

    def summarize_line(words: Column) -> Column:
        prefix = F.slice(words, 1, _PREFIX_WORDS)
        return F.struct(
            F.xxhash64(F.lower(F.concat_ws(" ", words))).alias("line"),
            F.xxhash64(F.lower(F.concat_ws(" ", prefix))).alias("opening"),
            F.size(words).alias("words"),
        )

    line_words = F.transform(
        F.split(F.regexp_replace("text", "[0-9]+", "0"), "\n"), _words
    )
    line_summaries = F.transform(line_words, summarize_line).alias("lines")
    hashed_docs = store(
        texts.select(
            "doc_id", "host", F.xxhash64("text").alias("digest"), line_summaries
        )
    )
    non_blank_lines = F.filter("lines", lambda line: line["words"] > 0)
    line_set = F.sort_array(F.array_distinct(non_blank_lines)).alias("lines")
    duplicate_groups = hashed_docs.rows.groupBy("host", "digest", line_set)
    distinct_docs = store(duplicate_groups.agg(F.min("doc_id").alias("doc_id")))
    frequent_lines = materialize(_find_frequent_lines(distinct_docs.rows, limits))
    distinct_docs.discard()
    lines = hashed_docs.rows.select("doc_id", "host", F.posexplode("lines"))
    lines = lines.select("doc_id", "host", "pos", "col.line", "col.words")
    boilerplate = materialize(
        lookup_join(
            lines.where("words > 0"),
            frequent_lines,
            ["host", "line"],
            spread_by="doc_id",
        )
        .where(F.col("documents").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("pos")).alias("removed_lines"),
            F.sum("words").alias("removed_words"),
        )
    )
    hashed_docs.discard()
    return boilerplate


def _find_frequent_lines(
    distinct_docs: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return each boilerplate ``(host, line)`` pair with its ``documents`` count."""
    host_sizes = distinct_docs.groupBy("host").agg(F.count("*").alias("host_documents"))
    above_share = F.col("documents") > limits.max_line_share * F.col("host_documents")
    candidates = store(
        lookup_join(
            _find_frequent_keys(distinct_docs, "line", limits),
            host_sizes,
            ["host"],
            spread_by="line",
        )
        .where(above_share | (F.col("documents") > limits.line_ceiling))
        .select("host", "line", "documents", above_share.alias("above_share")),
        below_share=F.count_if(~F.col("above_share")),
    )
    frequent_lines = candidates.rows.where("above_share").drop("above_share")
    if not candidates.totals["below_share"]:
        return frequent_lines
    return frequent_lines.unionByName(
        _filter_low_share_candidates(distinct_docs, candidates, limits)
    )


def _find_frequent_keys(
    distinct_docs: DataFrame, key: str, limits: QualityThresholds
) -> DataFrame:
    """Return each host's lines or prefixes found in more than ``max_line_documents`` documents."""
    return (
        distinct_docs.select(
            "host", F.explode(F.array_distinct(F.col("lines")[key])).alias(key)
        )
        .groupBy("host", key)
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") > limits.max_line_documents)
    )


def _filter_low_share_candidates(
    distinct_docs: DataFrame, candidates: MaterializedStep, limits: QualityThresholds
) -> DataFrame:
    """Return candidate lines below the share threshold, excluding near-duplicate content.

    A line is near-duplicate content if most of its documents would lose too many words without
    their recurring lines, and at most ``line_ceiling`` of them are mostly original. Lines above the
    share threshold are always removed, so they are excluded here to keep a host's page template
    from making all its pages look like near-duplicates.
    """
    frequent_prefixes = store(_find_frequent_keys(distinct_docs, "opening", limits))
    lines = distinct_docs.select("doc_id", "host", F.inline("lines"))
    candidate_flags = candidates.rows.drop("documents")
    lines = lookup_join(
        lines, candidate_flags, ["host", "line"], "doc_id", at_most=candidates.count
    )
    lines = lines.where(~F.col("above_share").eqNullSafe(True))
    lines = lookup_join(
        lines,
        frequent_prefixes.rows,
        ["host", "opening"],
        "doc_id",
        at_most=frequent_prefixes.count,
    )

    n_words = F.col("words")
    n_shared = F.col("shared")
    doc_stats = lines.groupBy("doc_id", "host").agg(
        F.sum(n_words).alias("words"),
        F.sum(F.when(F.col("documents").isNotNull(), n_words).otherwise(0)).alias(
            "shared"
        ),
        F.collect_list(F.when(~F.col("above_share"), F.col("line"))).alias("suspects"),
    )
    is_frequent_in_originals = F.count_if(2 * n_shared <= n_words) > limits.line_ceiling
    is_safe_to_remove = 2 * F.count_if(
        _loses_too_many_words(n_words, n_shared, limits)
    ) <= F.count("*")
    return (
        doc_stats.withColumn("line", F.explode("suspects"))
        .groupBy("host", "line")
        .agg(
            F.count("*").alias("documents"),
            (is_frequent_in_originals | is_safe_to_remove).alias("goes"),
        )
        .where("goes")
        .drop("goes")
    )


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def _count_repeated_words(words: Column, window_words: int) -> Column:
    """Count words in repeated windows. A hash check skips the sort when none repeat, as is usual."""
    n_windows = F.size(words) - window_words + 1
    starts = F.sequence(F.lit(0), n_windows - 1)

    # Inside a lambda, ``slice`` would copy all the words for every window.
    def get_window_words(start: Column) -> list[Column]:
        return [words[start + k] for k in range(window_words)]

    def build_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_window_words(start)).alias("text"), start.alias("at")
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            prev_window = F.get(sorted_windows, index - 1)
            next_window = F.get(sorted_windows, index + 1)
            return (window["text"] == prev_window["text"]) | (
                window["text"] == next_window["text"]
            )

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["at"])

    def count_covered_words(repeated_starts: Column) -> Column:
        new_word_counts = F.transform(
            repeated_starts,
            lambda start, i: F.least(
                start - F.get(repeated_starts, i - 1), F.lit(window_words)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_window_words(start)))
    exact_count = _let(
        _let(F.sort_array(F.transform(starts, build_window)), find_repeated_starts),
        count_covered_words,
    )
    return F.when(
        (n_windows < 2) | (F.size(F.array_distinct(hashes)) == n_windows), 0
    ).otherwise(exact_count)


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(retained_positions, lambda pos: lines[pos]), "\n"
        )

    return F.when(positions.isNull(), text).otherwise(
        _let(F.split(text, "\n"), join_retained_lines)
    )


def _let(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` reuses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
