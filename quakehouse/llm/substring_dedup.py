"""Deduplicate exact substrings using sharded suffix arrays.

A *window* is a string of ``length`` bytes inside one document, and its *anchor* is its minimizer:
the substring with the lowest hash. Equal windows have equal anchors, so sharding the suffix arrays
by anchor misses no matches. A *piece* is a run of consecutive windows that share an anchor.

1. Shuffle only anchor hashes to find the *candidate* windows: those with a duplicate anchor.
2. Extract their pieces. Duplicate pieces are reduced to the earliest before the shuffle.
3. Re-split the pieces of skewed anchors using longer anchors, until no group is too large.
4. Build a suffix array and LCP array per shard to find the first occurrence of each window.
5. Remove the bytes of all other candidate windows, which are duplicates.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.llm.batches import (
    flatten_binary_array,
    merge_spans,
    lengths_to_offsets,
    run_starts,
    iter_text_blocks,
    true_runs,
    rebatch_by_key,
    without_spans,
)
from quakehouse.llm.corpus import encode_texts
from quakehouse.llm.suffix_array import permuted_lcp_array, suffix_array
from quakehouse.operators.reuse import materialize
from quakehouse.operators.skew import find_skewed_keys

# Successive anchor sizes, as fractions of the window length. The last is the whole window.
_ANCHOR_SHARES = (0.32, 0.68, 0.92, 1.0)

_HASHED_BYTES = 1 << 16
_COMBINED_BLOCKS = 512
_PIECES_PER_SHARD = 2_500
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_CONTINUATION_BYTES = range(0x80, 0xC0)

_RANGES_SCHEMA = "doc_id LONG, start LONG, stop LONG"
_PIECES_SCHEMA = "anchor LONG, piece BINARY, doc_id LONG, start LONG"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_RESULT_SCHEMA = "doc_id LONG, n_bytes LONG, removed ARRAY<STRUCT<start LONG, stop LONG>>, kept BINARY"


class _Passage(NamedTuple):
    doc_id: int
    start: int
    text: bytes


def deduplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    max_group: int = 2_000,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that has an earlier occurrence.

    Occurrences are ordered by document id, then offset. Substrings are matched against the original
    input, may overlap, and never cross documents. Returns each document's ``doc_id``, ``n_bytes``,
    maximal ``removed`` byte spans and ``kept`` bytes. A span may start or end inside a character;
    ``whole_characters`` expands spans to character boundaries, so ``kept`` is valid UTF-8.
    Anchors with more than ``max_group`` pieces are split, which does not affect the result.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Among identical
    texts, the one with the smallest id is kept. Long texts are hashed in chunks. Other columns are
    ignored, empty input returns no rows, and null or duplicate ids are handled as in
    ``corpus.deduplicate_by_doc_id``.
    """
    texts = encode_texts(docs)
    first_size, *longer_sizes = sorted(
        {max(1, round(length * s)) for s in _ANCHOR_SHARES}
    )
    candidates = materialize(_find_candidate_windows(texts, length, first_size))

    split_fn = partial(_split_candidates, length=length, anchor_size=first_size)
    pieces = _deduplicate_pieces(
        texts.join(candidates, "doc_id").mapInArrow(split_fn, _PIECES_SCHEMA)
    )
    unskewed_pieces = []
    for anchor_size in longer_sizes:
        skewed_keys = find_skewed_keys(pieces, ["anchor"], max_group)
        if skewed_keys is None:
            break
        unskewed_pieces.append(pieces.join(skewed_keys, "anchor", "left_anti"))
        split_fn = partial(_resplit_pieces, length=length, anchor_size=anchor_size)
        pieces = _deduplicate_pieces(
            pieces.join(skewed_keys, "anchor", "semi").mapInArrow(
                split_fn, _PIECES_SCHEMA
            )
        )

    first_occurrences = (
        reduce(DataFrame.unionByName, unskewed_pieces, pieces)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_find_first_occurrences, length=length), _RANGES_SCHEMA)
    )
    return (
        texts.join(candidates, "doc_id", "left")
        .join(
            _collect_ranges_by_document(first_occurrences, "originals"),
            "doc_id",
            "left",
        )
        .mapInArrow(
            partial(_remove_duplicate_spans, length=length, widen=whole_characters),
            _RESULT_SCHEMA,
        )
    )


def _find_candidate_windows(
    texts: DataFrame, length: int, anchor_size: int
) -> DataFrame:
    # The map-side combine depends on row order, so sort to keep task retries deterministic.
    occurrences = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(_emit_anchors, length=length, anchor_size=anchor_size),
        "anchor LONG, doc_id LONG, start LONG, windows LONG, recurs BOOLEAN",
    )
    is_duplicate = F.col("recurs") | (
        F.count("*").over(Window.partitionBy("anchor")) > 1
    )
    duplicates = occurrences.withColumn("recurs", is_duplicate).where("recurs")
    stop = F.col("start") + F.col("windows")
    return _collect_ranges_by_document(duplicates.withColumn("stop", stop), "suspects")


def _collect_ranges_by_document(ranges: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's disjoint ranges into a sorted array: start, stop, start, stop, ..."""
    endpoints = F.sort_array(F.flatten(F.collect_list(F.array("start", "stop"))))
    return (
        ranges.repartition("doc_id").groupBy("doc_id").agg(endpoints.alias(output_col))
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct("doc_id", "start")).alias("first")
    deduplicated = pieces.groupBy("anchor", "piece").agg(first_occurrence)
    return materialize(deduplicated.select("anchor", "piece", "first.*"))


def _emit_anchors(batches, length: int, anchor_size: int) -> Iterator[pa.RecordBatch]:
    """Emit each anchor once per group of blocks, plus window ranges for local duplicates."""
    passages = (
        _Passage(doc_id, 0, text)
        for block in iter_text_blocks(batches)
        for doc_id, text in zip(block["doc_id"].to_pylist(), block["text"].to_pylist())
    )
    block_pieces = (
        _extract_pieces(block, length, anchor_size)[:4]
        for block in _batch_passages(passages, length)
    )
    while combined := list(islice(block_pieces, _COMBINED_BLOCKS)):
        anchors, doc_ids, starts, n_windows = map(np.concatenate, zip(*combined))
        _, first_idx, counts = np.unique(anchors, return_index=True, return_counts=True)
        is_duplicate = np.ones(len(anchors), bool)
        is_duplicate[first_idx[counts == 1]] = False
        first_idx.sort()
        runs = np.union1d(run_starts(is_duplicate), run_starts(doc_ids))
        run_windows = np.add.reduceat(n_windows, runs)[is_duplicate[runs]]
        runs = runs[is_duplicate[runs]]
        row_idx = np.concatenate((first_idx, runs))
        yield pa.record_batch(
            {
                # Ranges are already known candidates, so their key only has to distribute evenly.
                "anchor": np.concatenate(
                    (anchors[first_idx], (doc_ids[runs] << 24) + starts[runs])
                ),
                "doc_id": doc_ids[row_idx],
                "start": starts[row_idx],
                "windows": np.concatenate(
                    (n_windows[first_idx] * ~is_duplicate[first_idx], run_windows)
                ),
                "recurs": np.arange(len(row_idx)) >= len(first_idx),
            }
        )


def _split_candidates(
    batches, length: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    passages = (
        _Passage(doc_id, start, text[start : stop + length - 1])
        for block in iter_text_blocks(batches)
        for doc_id, text, endpoints in zip(
            block["doc_id"].to_pylist(), block["text"].to_pylist(), block["suspects"]
        )
        for start, stop in _xor_ranges(endpoints)
    )
    return _split_passages(passages, length, anchor_size)


def _resplit_pieces(batches, length: int, anchor_size: int) -> Iterator[pa.RecordBatch]:
    passages = (
        _Passage(row["doc_id"], row["start"], row["piece"])
        for batch in batches
        for row in batch.to_pylist()
    )
    return _split_passages(passages, length, anchor_size)


def _split_passages(
    passages: Iterable[_Passage], length: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    for block in _batch_passages(passages, length):
        anchors, doc_ids, starts, n_windows, positions, data = _extract_pieces(
            block, length, anchor_size
        )
        spans = zip(positions.tolist(), (positions + n_windows + length - 1).tolist())
        pieces = pa.array([data[start:stop] for start, stop in spans], pa.binary())
        yield pa.record_batch(
            {"anchor": anchors, "piece": pieces, "doc_id": doc_ids, "start": starts}
        )


def _batch_passages(
    passages: Iterable[_Passage], length: int
) -> Iterator[list[_Passage]]:
    """Batch passages into blocks that fit a CPU cache.

    Long passages are split into overlapping chunks so that no window is lost.
    """
    block, size = [], 0
    for doc_id, start, text in passages:
        for pos in range(0, len(text) - length + 1, _HASHED_BYTES):
            block.append(
                _Passage(
                    doc_id, start + pos, text[pos : pos + _HASHED_BYTES + length - 1]
                )
            )
            size += len(block[-1].text)
            if size >= _HASHED_BYTES:
                yield block
                block, size = [], 0
    if block:
        yield block


def _extract_pieces(block: list[_Passage], length: int, anchor_size: int) -> tuple:
    """Split a block of passages into pieces.

    Returns arrays of each piece's anchor, document id, document offset, window count and block
    offset, followed by the block's concatenated text.
    """
    doc_ids, starts, texts = zip(*block)
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])

    hashes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    for step in _doubling_steps(anchor_size):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, step, 1 << 64))
            + hashes[step:]
        )
    hashes *= np.uint64(_HASH_MULTIPLIER)
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(length - anchor_size + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    window_ends = offsets[1:] - length + 1
    boundaries = np.sort(
        np.concatenate((run_starts(minimizers), offsets[:-1], window_ends))
    )
    passage_idx = np.searchsorted(offsets[:-1], boundaries[:-1], side="right") - 1
    n_windows = np.diff(boundaries)
    is_valid = (n_windows > 0) & (boundaries[:-1] < window_ends[passage_idx])
    positions = boundaries[:-1][is_valid]
    passage_idx = passage_idx[is_valid]
    anchors = hashes[minimizers[positions] & _POSITION_MASK].view(np.int64)
    doc_offsets = np.array(starts)[passage_idx] + positions - offsets[passage_idx]
    return (
        anchors,
        np.array(doc_ids)[passage_idx],
        doc_offsets,
        n_windows[is_valid],
        positions,
        data,
    )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one value to ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def _find_first_occurrences(batches, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of windows that are first occurrences, using one suffix array per shard."""
    for shard in rebatch_by_key(batches, "anchor", _PIECES_PER_SHARD):
        # No two pieces share a window, so this sort puts earlier windows at lower offsets.
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = flatten_binary_array(shard["piece"].combine_chunks())
        sa = suffix_array(data)
        is_group_start = (permuted_lcp_array(data, sa) < length)[sa]

        is_window = np.arange(len(data)) + length <= np.repeat(
            offsets[1:], np.diff(offsets)
        )
        positions = np.where(is_window[sa], sa, len(data))
        is_first = np.zeros(len(data) + 1, bool)
        is_first[np.minimum.reduceat(positions, np.flatnonzero(is_group_start))] = True

        # Insert a separator after each piece so that runs cannot cross piece boundaries.
        starts, stops = true_runs(np.insert(is_first[:-1], offsets[1:], False))
        padded_offsets = offsets + np.arange(len(offsets))
        piece_idx = np.searchsorted(padded_offsets, starts, side="right") - 1
        shift = shard["start"].to_numpy()[piece_idx] - padded_offsets[piece_idx]
        doc_ids = shard["doc_id"].to_numpy()[piece_idx]
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": starts + shift, "stop": stops + shift}
        )


def _remove_duplicate_spans(
    batches, length: int, widen: bool
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        texts = block["text"].to_pylist()
        removed_spans = [
            merge_spans(
                (start, stop + length - 1)
                for start, stop in _xor_ranges(*endpoint_lists)
            )
            for endpoint_lists in zip(block["suspects"], block["originals"])
        ]
        if widen:
            removed_spans = list(map(_expand_to_char_boundaries, texts, removed_spans))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed_spans, _SPANS_TYPE),
                "kept": pa.array(map(without_spans, texts, removed_spans), pa.binary()),
            }
        )


def _expand_to_char_boundaries(
    text: bytes, spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Expand byte spans to UTF-8 character boundaries and merge any overlaps."""

    def find_boundary(pos: int, step: int) -> int:
        while 0 < pos < len(text) and text[pos] in _CONTINUATION_BYTES:
            pos += step
        return pos

    return merge_spans(
        (find_boundary(start, -1), find_boundary(stop, 1)) for start, stop in spans
    )


def _xor_ranges(*endpoint_lists: pa.ListScalar) -> list[list[int]]:
    """Return the maximal ranges covered by an odd number of the lists (symmetric difference).

    For two lists where one covers the other, this is their set difference.
    """
    arrays = [
        endpoints.values.to_numpy()
        for endpoints in endpoint_lists
        if endpoints.is_valid
    ]
    if not arrays:
        return []
    endpoints, counts = np.unique(np.concatenate(arrays), return_counts=True)
    return endpoints[counts % 2 == 1].reshape(-1, 2).tolist()
