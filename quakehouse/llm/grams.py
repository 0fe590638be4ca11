"""N-grams as byte strings of space-separated words, with the empty word marking end of text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.llm.batches import Words

END_WORD = b""

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_GRAMS_PER_SLOT, _MAX_SLOTS = 3, 1 << 22
_TWO_BIT_MASKS = np.array(
    [1 << (pair & 63) | 1 << (pair >> 6) for pair in range(1 << 12)], np.uint64
)


def gram_prefix(gram_col: str, n_words: int) -> Column:
    """Return up to the first ``n_words`` words of each n-gram."""
    return F.substring_index(F.col(gram_col).cast("string"), " ", n_words).cast(
        "binary"
    )


def gram_suffix(gram_col: str, n_words: int) -> Column:
    """Return up to the last ``n_words`` words of each n-gram."""
    return gram_prefix(gram_col, -n_words)


@dataclass(frozen=True)
class Stream:
    """A token sequence, dictionary-encoded as ``codes`` into ``words``, with a hash per token."""

    words: pa.Array
    codes: np.ndarray
    word_hashes: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, end_positions=()) -> "Stream":
        """Build a stream from tokens, inserting ``END_WORD`` before each of ``end_positions``."""
        encoded = tokens.dictionary_encode()
        words = pa.concat_arrays(
            [encoded.dictionary, pa.array([END_WORD], tokens.type)]
        )
        codes = np.insert(
            encoded.indices.to_numpy(), np.asarray(end_positions, int), len(words) - 1
        )
        hashes = pd.util.hash_array(
            words.to_numpy(zero_copy_only=False), categorize=False
        )
        return cls(words, codes, hashes[codes])

    @classmethod
    def of_texts(cls, words: Words) -> "Stream":
        """Concatenate texts into one stream, with ``END_WORD`` at the start and after each text."""
        return cls.of(words.values, words.bounds)

    def hashes(self, length: int) -> np.ndarray:
        """Return the hash of every ``length``-word n-gram, indexed by start position."""
        hashes = np.zeros(max(len(self.codes) - length + 1, 0), np.uint64)
        for offset in range(length):
            hashes *= _HASH_MULTIPLIER
            hashes += self.word_hashes[offset : offset + len(hashes)]
        return hashes

    def grams(self, starts: np.ndarray, length: int) -> pa.Array:
        """Return the ``length``-word n-grams at the given start positions."""
        columns = [
            self.words.take(self.codes[starts + offset]) for offset in range(length)
        ]
        return pc.binary_join_element_wise(*columns, pa.scalar(b" ", self.words.type))


def gram_hashes(grams: pa.Array) -> np.ndarray:
    """Hash n-grams of any length, consistently with ``Stream.hashes``."""
    token_lists = pc.split_pattern(grams, b" ")
    stream = Stream.of(token_lists.flatten())
    offsets = token_lists.offsets.to_numpy()
    lengths = np.diff(offsets)
    hashes = np.zeros(len(grams), np.uint64)
    for length in np.unique(lengths).tolist():
        length_mask = lengths == length
        hashes[length_mask] = stream.hashes(length)[offsets[:-1][length_mask]]
    return hashes


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash to one of ``n_buckets`` buckets. Sorted hashes yield sorted bucket ids."""
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64)


@dataclass(frozen=True)
class GramFilter:
    """A size-bounded Bloom filter that avoids shuffling n-grams with no match in a join.

    It has no false negatives, so a saturated filter costs time but never changes the result.
    """

    slots: np.ndarray

    @classmethod
    def of(cls, grams_df: DataFrame, n_grams: int) -> "GramFilter":
        """Build the filter from a DataFrame with ``n_grams`` values in its ``gram`` column."""
        n_slots = min(n_grams // _GRAMS_PER_SLOT + 1, _MAX_SLOTS)

        def compute_masks(batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots_and_masks = _bloom_slots_and_masks(
                    gram_hashes(batch["gram"]), n_slots
                )
                yield pa.record_batch(list(slots_and_masks), ["slot", "bits"])

        slots = np.zeros(n_slots, np.int64)
        if n_grams:
            masks_df = grams_df.select("gram").mapInArrow(
                compute_masks, "slot LONG, bits LONG"
            )
            slot_masks = (
                masks_df.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
            )
            slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(slots)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether the source table might contain the n-gram for each hash."""
        slots, masks = _bloom_slots_and_masks(hashes, len(self.slots))
        return self.slots.take(slots) & masks == masks


def _bloom_slots_and_masks(
    hashes: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's slot index and a bitmask with up to four bits set."""
    signed_hashes = hashes.view(np.int64)
    masks = _TWO_BIT_MASKS.take(signed_hashes >> 8 & 0xFFF)
    masks |= _TWO_BIT_MASKS.take(signed_hashes >> 20 & 0xFFF)
    return assign_buckets(hashes, n_slots), masks.view(np.int64)
