"""Array helpers for the Arrow batches that Spark passes to a task.

Data is processed in bounded-size blocks so that task memory does not grow with input size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 22

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes(range(256)).lower()


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's concatenated bytes, and its value offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the values between consecutive byte offsets of ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def block_ranges(
    offsets: np.ndarray, block_size: int = BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return index ranges that group whole segments into blocks of about ``block_size``."""
    block_starts = run_starts(offsets[:-1] // block_size)
    return pairwise([*block_starts.tolist(), len(offsets) - 1])


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` that each contain about ``BLOCK_BYTES`` of ``text``."""
    for batch in batches:
        for start, stop in block_ranges(flatten_binary_array(batch["text"])[1]):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``target_rows``, never splitting a key."""
    buffer, buffered_rows = [], 0
    slices = (
        b.slice(offset, target_rows)
        for b in batches
        for offset in range(0, b.num_rows, target_rows)
    )
    for batch in slices:
        starts = run_starts(batch[key].to_numpy())
        if buffered_rows + batch.num_rows >= target_rows and len(starts) > 1:
            yield pa.Table.from_batches(
                [*buffer, batch.slice(0, starts[-1])]
            ).combine_chunks()
            buffer = []
            buffered_rows = 0
            batch = batch.slice(starts[-1])
        buffer.append(batch)
        buffered_rows += batch.num_rows
    if buffered_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def without_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Return ``text`` with ``spans`` removed. The spans must be sorted and disjoint."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(edges[::2], edges[1::2]))


@dataclass(frozen=True)
class Words:
    """ASCII-lowercased words of a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i+1]``."""

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split binary texts at any of the bytes in ``separators``."""
        data, offsets = flatten_binary_array(texts)
        data = data.tobytes()
        word_byte_table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        values = binary_array(
            data.translate(_LOWER_CASE, separators), lengths_to_offsets(stops - starts)
        )
        return cls(values, np.searchsorted(starts, offsets), starts, stops, offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def byte_span(self, text: int, start: int, stop: int) -> tuple[int, int]:
        """Return the byte span of words ``start:stop`` within the text at index ``text``."""
        word_offset = self.bounds[text]
        byte_offset = self.text_starts[text]
        return int(self.starts[word_offset + start] - byte_offset), int(
            self.stops[word_offset + stop - 1] - byte_offset
        )
