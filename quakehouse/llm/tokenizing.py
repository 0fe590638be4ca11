"""Tokenize text using a ``tokenizers`` definition file, caching the ids of each distinct word.

A byte-level tokenizer never merges across word boundaries, so a text's ids are the concatenated
ids of its words. Words repeat so often that cache lookups are far cheaper than encoding every text.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quakehouse.llm.batches import (
    binary_array,
    block_ranges,
    flatten_binary_array,
    lengths_to_offsets,
)
from quakehouse.storage import Folder

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32
_PHRASE_CHARS = 512
_TEXTS_PER_BATCH = 256
_PLAIN_ADDED_TOKEN = re.compile(r"[<\[][\w|/<>\[\]-]*", re.ASCII)


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Broadcast:
    """Broadcast an ``Encoder`` so that executors do not need access to the tokenizer file."""
    folder, filename = os.path.split(tokenizer_path or default_tokenizer_path())
    return spark.sparkContext.broadcast(
        Encoder(Folder(spark, folder or ".").read_text(filename))
    )


class Encoder:
    """Cached equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``; no truncation."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _can_split_at_words(json.loads(tokenizer_json))
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self.max_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.max_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __setstate__(self, state: dict) -> None:
        # Spark runs one task per executor core, so extra threads would only cause CPU contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        vars(self).update(state)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary texts, appending ``end_id`` to each; return flat ids and per-text counts."""
        blocks = [
            self._encode(texts[lo:hi], end_id)
            for lo, hi in block_ranges(flatten_binary_array(texts)[1])
        ]
        ids, counts = zip(*blocks)
        return np.concatenate(ids), np.concatenate(counts)

    def _encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_word:
            is_boundary[_find_word_starts(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        encoded = pa.array(self._ids_of(_as_list(words.dictionary)), pa.large_binary())
        id_bytes, id_offsets = flatten_binary_array(encoded.take(words.indices))
        boundaries = (
            id_offsets[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize
        )
        return (
            np.insert(id_bytes.view(ID_TYPE), boundaries[1:], end_id),
            np.diff(boundaries) + 1,
        )

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        if len(self._known) + len(cache_misses) > _MAX_CACHED_WORDS:
            self._known = {
                word: ids for word, ids in zip(words, encoded) if ids is not None
            }
        for i, ids in zip(
            cache_misses, self._encode_anew([words[i] for i in cache_misses])
        ):
            encoded[i] = ids
            if len(words[i]) <= _MAX_CACHED_WORD_BYTES:
                self._known[words[i]] = ids
        return encoded

    def _encode_anew(self, words: list[bytes]) -> list[bytes]:
        """Encode words joined into phrases for speed, then split the ids using token lengths."""
        texts = [word.decode(errors="replace") for word in words]
        if not self._by_word:
            return [np.array(ids, ID_TYPE).tobytes() for ids in self._plain_ids(texts)]
        phrases = []
        for previous, text in zip([" ", *texts], texts):
            if (
                text[0] == " "
                and not previous[-1].isspace()
                and len(phrases[-1]) < _PHRASE_CHARS
            ):
                phrases[-1] += text
            else:
                phrases.append(text)
        ids = np.fromiter(chain.from_iterable(self._plain_ids(phrases)), ID_TYPE)
        word_starts = lengths_to_offsets([len(text.encode()) for text in texts])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_starts
        )
        return _as_list(binary_array(ids, token_offsets * ID_TYPE.itemsize))

    def _plain_ids(self, texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = texts[start : start + _TEXTS_PER_BATCH]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids


def _as_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _can_split_at_words(config: dict) -> bool:
    """Check whether splitting text at ``_find_word_starts`` is guaranteed to preserve its ids."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            _PLAIN_ADDED_TOKEN.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config.get("added_tokens", [])
        )
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets where a byte-level tokenizer always splits, regardless of wider context.

    These are a space or line feed after a visible ASCII character, a space before an ASCII letter,
    and a comma or period after an ASCII letter.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = data - np.uint8(ord("!")) <= ord("~") - ord("!")
    inner = data[1:-1]
    is_space = inner == ord(" ")
    return 1 + np.flatnonzero(
        (is_space | (inner == ord("\n"))) & is_visible[:-2]
        | is_space & is_letter[2:]
        | ((inner == ord(",")) | (inner == ord("."))) & is_letter[:-2]
    )
