"""Store a tokenized corpus in binary shards, sorted by ascending ``doc_id``.

    <folder>/shards/<name>.ids     concatenated token ids of the shard's documents, little-endian,
                                   16-bit if the vocabulary fits and 32-bit otherwise
    <folder>/shards/<name>.index   ``QHEF``, one byte for the token id width, then two Elias-Fano
                                   sequences: document offsets into the token ids, and document ids
    <folder>/manifest/             Parquet, one row per shard, including its global token offset

Each task attempt writes to unique file names, and only attempts that Spark commits are recorded
in the manifest, so orphaned files from a lost executor are never read.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakehouse.llm.batches import (
    binary_array,
    block_ranges,
    lengths_to_offsets,
    iter_text_blocks,
)
from quakehouse.llm.corpus import encode_texts
from quakehouse.llm.elias_fano import EliasFano
from quakehouse.llm.tokenizing import ID_TYPE, broadcast_encoder
from quakehouse.operators.reuse import store
from quakehouse.sources.files import arrow_location
from quakehouse.storage import Folder

_MAGIC = b"QHEF"
_SHARDS_SCHEMA = (
    "shard STRING, first_doc_id LONG, last_doc_id LONG, n_documents LONG, n_tokens LONG"
)
_DOCUMENTS_PER_BATCH = 4096
_TOKENS_PER_BATCH = 1 << 21


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to a new ``folder``.

    A shard is closed once it reaches ``shard_tokens`` tokens; documents never span shards.
    Null or empty text encodes to just ``end_id``, and duplicate texts are stored separately.
    Other columns are ignored, and empty input produces an empty manifest. See
    ``corpus.deduplicate_by_doc_id`` for how null or duplicate document ids are handled.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).has("manifest"):
        raise FileExistsError(f"{folder} holds a token store already")
    files, root = arrow_location(spark, folder)
    encoder = broadcast_encoder(spark, tokenizer_path)

    def write_partition(batches):
        byte_width = 2 if max(encoder.value.max_id, end_id) < 1 << 16 else 4
        blocks = (
            (
                block["doc_id"].to_numpy().copy(),
                *encoder.value.encode(block["text"], end_id),
            )
            for block in iter_text_blocks(batches)
        )
        for first_block in blocks:
            yield _write_shard(
                files, root, chain([first_block], blocks), byte_width, shard_tokens
            )

    sorted_docs = (
        encode_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    shards = store(sorted_docs.mapInArrow(write_partition, _SHARDS_SCHEMA))
    running_total = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
    shards.rows.withColumn("start", running_total - F.col("n_tokens")).write.parquet(
        f"{folder}/manifest"
    )
    shards.discard()


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a single binary value of packed little-endian unsigned 32-bit integers.
    """
    files, root = arrow_location(spark, folder)

    def read_partition(batches):
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenShard(files, f"{root}/shards/{entry['shard']}").scan(
                entry["start"]
            )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = _read_manifest(spark, folder).repartitionByRange(
        num_partitions, "first_doc_id"
    )
    return shards.mapInArrow(
        read_partition, "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"
    )


def read_document_tokens(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray:
    """Read one document's token ids without scanning the others. Raise ``KeyError`` if missing."""
    contains_doc_id = F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
    entry = _read_manifest(spark, folder).where(contains_doc_id).first()
    if entry is None:
        raise KeyError(doc_id)
    files, root = arrow_location(spark, folder)
    return TokenShard(files, f"{root}/shards/{entry.shard}").document(doc_id)


class TokenShard:
    """Random and sequential access to one shard. Only its compressed index is held in memory."""

    def __init__(self, files: fs.FileSystem, path: str):
        self._files, self._path = files, path
        with files.open_input_stream(f"{path}.index", compression=None) as index:
            if index.read(len(_MAGIC)) != _MAGIC:
                raise ValueError(f"{path}.index is not the index of a token shard")
            self._width = index.read(1)[0]
            self.boundaries = EliasFano.read(index)
            self.doc_ids = EliasFano.read(index)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of one document."""
        idx = bisect_left(self.doc_ids, doc_id)
        if idx == len(self.doc_ids) or self.doc_ids[idx] != doc_id:
            raise KeyError(doc_id)
        with self._files.open_input_file(f"{self._path}.ids") as source:
            return self._ids(source, self.boundaries[idx], self.boundaries[idx + 1])

    def scan(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order, in batches of bounded size."""
        with self._files.open_input_file(f"{self._path}.ids") as source:
            for start in range(0, len(self.doc_ids), _DOCUMENTS_PER_BATCH):
                rows = np.arange(
                    start, min(start + _DOCUMENTS_PER_BATCH, len(self.doc_ids)) + 1
                )
                doc_ids, boundaries = self.doc_ids.select(
                    rows[:-1]
                ), self.boundaries.select(rows)
                for lo, hi in block_ranges(boundaries, _TOKENS_PER_BATCH):
                    offsets = boundaries[lo : hi + 1]
                    ids = self._ids(source, int(offsets[0]), int(offsets[-1]))
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids[lo:hi],
                            "start": base_offset + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": binary_array(
                                ids, (offsets - offsets[0]) * ID_TYPE.itemsize
                            ),
                        }
                    )

    def _ids(self, source: pa.NativeFile, start: int, stop: int) -> np.ndarray:
        data = source.read_at((stop - start) * self._width, start * self._width)
        if len(data) != (stop - start) * self._width:
            raise ValueError(f"{self._path}.ids is shorter than its index says")
        return np.frombuffer(data, f"<u{self._width}").astype(ID_TYPE)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARDS_SCHEMA}, start LONG").parquet(
        f"{folder}/manifest"
    )


def _write_shard(
    files: fs.FileSystem,
    root: str,
    blocks: Iterator[tuple],
    byte_width: int,
    shard_tokens: int,
) -> pa.RecordBatch:
    """Write blocks until the shard is full or the input is exhausted; return its manifest row."""
    name, doc_ids, counts = uuid.uuid4().hex, [], []
    files.create_dir(f"{root}/shards")
    with files.open_output_stream(
        f"{root}/shards/{name}.ids", compression=None
    ) as sink:
        for block_doc_ids, ids, block_counts in blocks:
            sink.write(ids.astype(f"<u{byte_width}"))
            doc_ids.append(block_doc_ids)
            counts.append(block_counts)
            if sink.tell() >= shard_tokens * byte_width:
                break
    doc_ids = np.concatenate(doc_ids)
    boundaries = lengths_to_offsets(np.concatenate(counts))
    with files.open_output_stream(
        f"{root}/shards/{name}.index", compression=None
    ) as sink:
        sink.write(_MAGIC + bytes([byte_width]))
        sink.write(
            EliasFano.encode(boundaries).to_bytes()
            + EliasFano.encode(doc_ids).to_bytes()
        )
    return pa.record_batch(
        {
            "shard": [name],
            "first_doc_id": doc_ids[:1],
            "last_doc_id": doc_ids[-1:],
            "n_documents": [len(doc_ids)],
            "n_tokens": boundaries[-1:],
        }
    )
