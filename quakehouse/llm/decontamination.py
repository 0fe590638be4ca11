"""Cut passages of test items out of training documents.

The items are built into a generalised suffix automaton, and each document is streamed through it
where it lies, without a shuffle. A benchmark that is too large for one automaton is dealt into
blocks of bounded size, which the documents pass one after the other.
"""

import math
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quakehouse.llm.batches import (
    NOT_ALPHANUMERIC,
    Words,
    block_ranges,
    flatten_binary_array,
    merge_spans,
    true_runs,
    without_spans,
)
from quakehouse.llm.corpus import deduplicate_by_doc_id, utf8, pack_row
from quakehouse.llm.suffix_automaton import WindowFinder
from quakehouse.operators.reuse import materialize

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_FINDINGS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("longest_match", pa.int64()),
        ("hit_spans", _SPANS_TYPE),
        ("item_ids", pa.list_(pa.string())),
        ("remainder", pa.binary()),
    ]
)


@dataclass(frozen=True)
class MatchThresholds:
    """A match counts once it has ``words`` words, or covers the share ``coverage`` of an item.

    One automaton is built from about ``block_bytes`` of item text, which bounds what is broadcast.
    """

    words: int = 10
    coverage: float = 1.0
    block_bytes: int = 1 << 21

    def window(self, item_words: int) -> int:
        """How many consecutive words of such an item make a match."""
        return max(1, min(self.words, math.ceil(self.coverage * item_words)))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, limits: MatchThresholds = MatchThresholds()
) -> DataFrame:
    """Find and remove the words of each document that match an item ``(item_id, text)``.

    Words are runs of anything but ASCII punctuation, white space and control codes, with A-Z in
    lower case. The result has ``doc_id``, ``n_words``, ``n_hit``, ``longest_match`` (0 without a
    hit), the word ranges ``hit_spans``, the sorted ``item_ids`` as strings, ``cleaned_text``, and
    the input row as the struct ``document``, so that no extra column can clash.

    Null and empty texts have no words, in either table, and a text without a hit stays as it is.
    Long texts are read whole, and matches are judged on the input. Items that share an id are named
    once; one without an id is matched but not named. No items hit nothing, no documents give no
    rows, and null or repeated document ids are treated as ``corpus.identified`` says.
    """
    docs = deduplicate_by_doc_id(docs)
    rows = docs.select("doc_id", "text", pack_row(docs).alias("document"))
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8("text").alias("text")
    ).distinct()
    size = (
        items.agg(F.sum(F.length("text") + F.length(utf8("item_id")))).first()[0] or 1
    )
    blocks = math.ceil(size / limits.block_bytes)
    block_of_item = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))

    searched = rows.withColumn(
        "found", F.lit(None).cast(from_arrow_type(_FINDINGS_TYPE))
    )
    for block in range(blocks):
        if block:
            hits = materialize(
                searched.where("found.n_hit > 0").select("doc_id", "found")
            )
            searched = rows.join(hits, "doc_id", "left")
        index = _ItemIndex(items.where(block_of_item == block).toArrow(), limits)
        searched = searched.withColumn("found", _search_index(docs, index))

    cleaned = F.coalesce(F.col("found.remainder").cast("string"), "text").alias(
        "cleaned_text"
    )
    return searched.select("doc_id", "found.*", cleaned, "document").drop("remainder")


@dataclass
class _Hits:
    spans: list[tuple[int, int]] = field(default_factory=list)
    windows: set[int] = field(default_factory=set)
    item_ids: set[str | None] = field(default_factory=set)
    longest: int = 0


class _ItemIndex:
    """The vocabulary and automaton of one block of items."""

    def __init__(self, items: pa.Table, limits: MatchThresholds):
        words = Words.of(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        self.vocabulary = encoded.dictionary
        sequences = np.split(encoded.indices.to_numpy(), words.bounds[1:-1])
        self.finder = WindowFinder(
            [
                (item_id, tokens.tolist(), limits.window(len(tokens)))
                for item_id, tokens in zip(items["item_id"].to_pylist(), sequences)
                if len(tokens)
            ]
        )

    def findings(self, texts: pa.Array, earlier: pa.Array) -> pa.Array:
        """What these items and the ``earlier`` blocks have found in each text."""
        words = Words.of(texts, NOT_ALPHANUMERIC)
        hits = self._hits(words)
        for row in pc.indices_nonzero(earlier.is_valid()).to_pylist():
            before = earlier[row].as_py()
            hits[row].spans += [
                (span["start"], span["stop"]) for span in before["hit_spans"]
            ]
            hits[row].item_ids.update(before["item_ids"])
            hits[row].longest = max(hits[row].longest, before["longest_match"])

        results = [
            (n_words, 0, 0, [], [], None) for n_words in np.diff(words.bounds).tolist()
        ]
        for row, found in hits.items():
            spans = merge_spans(found.spans)
            item_ids = found.item_ids.union(
                *(self.finder.names[w] for w in found.windows)
            ) - {None}
            cuts = [words.byte_span(row, *span) for span in spans]
            n_hit = sum(stop - start for start, stop in spans)
            remainder = without_spans(texts[row].as_py(), cuts)
            results[row] = (
                results[row][0],
                n_hit,
                found.longest,
                spans,
                sorted(item_ids),
                remainder,
            )
        return pa.array(results, _FINDINGS_TYPE)

    def _hits(self, words: Words) -> dict[int, _Hits]:
        """A word that no item has resets the automaton, so the runs between are streamed alone."""
        tokens = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        tokens = np.insert(tokens, words.bounds[1:], -1)
        text_starts = words.bounds + np.arange(len(words.bounds))
        starts, stops = true_runs(tokens >= 0)
        long_enough = stops - starts >= self.finder.shortest
        starts = starts[long_enough]
        stops = stops[long_enough]
        rows = np.searchsorted(text_starts, starts, side="right") - 1

        hits = defaultdict(_Hits)
        runs = np.column_stack((rows, starts - text_starts[rows], starts, stops))
        for row, shift, start, stop in runs.tolist():
            for first, last, window, length in self.finder.occurrences(
                tokens[start:stop].tolist()
            ):
                found = hits[row]
                found.spans.append((shift + first, shift + last))
                found.windows.add(window)
                found.longest = max(found.longest, length)
        return hits


def _search_index(docs: DataFrame, index: _ItemIndex) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        ranges = block_ranges(flatten_binary_array(texts)[1])
        found = [shared.value.findings(texts[a:b], earlier[a:b]) for a, b in ranges]
        return pa.concat_arrays(found)

    # Marked so, it is not evaluated a second time for a filter on its result.
    return search.asNondeterministic()(utf8("text"), "found")
