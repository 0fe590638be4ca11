"""Exact round-trip tests for tokenization, the token store and sequence packing."""

import io
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from quakehouse.llm.elias_fano import EliasFano
from quakehouse.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from quakehouse.llm.token_store import read_document_tokens, read_tokens, write_tokens
from quakehouse.llm.tokenizing import Encoder
from quakehouse.session import session_settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    make_dirty_documents,
)

FRAGMENTS = [
    *" \n\t.,'é1!  \x85\x1c😀",
    "  ",
    "a",
    "The",
    "'s",
    "<|endoftext|>",
    " word",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=6
)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, tokenizer_dir):
    tokenizer_json = (tokenizer_dir / request.param).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def compute_expected_token_ids(
    tokenizer: Tokenizer, text: str | None, end_id: int
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@settings(deadline=None, database=None, max_examples=400)
@given(texts=edge_case_texts)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, counts = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary()), 7
    )
    expected = [
        compute_expected_token_ids(reference_tokenizer, text, 7) for text in texts
    ]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(0, 40), min_size=1, max_size=700
    )
)
def test_elias_fano_round_trip(values):
    values.sort()
    encoded = EliasFano.read(io.BytesIO(EliasFano.encode(values).to_bytes()))
    assert encoded.select(np.arange(len(values))).tolist() == values


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2_000, 50_000))
    encoded = EliasFano.encode(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < np.log2(1_000) + 2.5
    assert (encoded.select(np.arange(len(offsets))) == offsets).all()


def test_token_store_round_trip(spark, tokenizer, tmp_path, many_partitions):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        generate_text(2),
        generate_text(2),
    ]
    texts = {i**11 - 5: text for i, text in enumerate(texts)}
    store_dir = str(tmp_path / "store")
    write_tokens(make_dirty_documents(documents(spark, texts)), store_dir)
    # Simulate an orphaned partial shard from a failed task.
    (tmp_path / "store" / "shards" / "unfinished.ids").write_bytes(b"\x01")

    expected = {
        doc_id: compute_expected_token_ids(tokenizer, text, 0)
        for doc_id, text in texts.items()
    }
    offsets = dict(zip(expected, accumulate(map(len, expected.values()), initial=0)))
    rows = collect_by_doc_id(read_tokens(spark, store_dir))
    assert {
        i: (row.start, row.n_tokens, unpack_token_ids(row.ids))
        for i, row in rows.items()
    } == {i: (offsets[i], len(ids), ids) for i, ids in expected.items()}
    assert len(list(tmp_path.rglob("*.index"))) > 1
    assert (
        read_document_tokens(spark, store_dir, 5**11 - 5).tolist()
        == expected[5**11 - 5]
    )
    with pytest.raises(KeyError):
        read_document_tokens(spark, store_dir, 3)
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, texts), store_dir)


def test_token_store_rotates_shards_preserves_large_ids_and_detects_truncation(
    spark, tokenizer, tmp_path
):
    texts = [generate_text(seed, 5) for seed in range(6)]
    store_dir = str(tmp_path)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        write_tokens(documents(spark, texts), store_dir, end_id=70_000, shard_tokens=1)
    rows = read_tokens(spark, store_dir).orderBy("start").collect()
    assert [unpack_token_ids(row.ids) for row in rows] == [
        compute_expected_token_ids(tokenizer, t, 70_000) for t in texts
    ]
    shards = list(tmp_path.rglob("*.ids"))
    assert len(shards) >= 3

    # Truncate a shard to simulate corruption.
    shards[0].write_bytes(shards[0].read_bytes()[:-4])
    with pytest.raises(PythonException, match="shorter than its index"):
        read_tokens(spark, store_dir).collect()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=80), st.sampled_from([16, 21, 31]))
def test_segment_tree_selects_best_fit_bin(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in remaining_capacities if free >= length), default=capacity
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    bin_ids, _ = best_fit_decreasing(np.array(lengths, int), capacity)
    assert sorted(capacity - np.bincount(bin_ids, lengths)) == sorted(
        remaining_capacities
    )


def test_chunks_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *[generate_text(i, i % 50) for i in range(300)],
    ]
    docs = documents(spark, texts)
    chunks = pack_documents(
        make_dirty_documents(docs), capacity=128, pool_bytes=100_000
    ).collect()
    repartitioned_chunks = pack_documents(
        docs.repartition(3), capacity=128, pool_bytes=100_000
    ).collect()
    assert sorted(chunks) == sorted(repartitioned_chunks)

    token_ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(token_ids_by_doc[chunk.doc_id])
        assert chunk.length == min(128, chunk.doc_tokens - chunk.start)
        token_ids_by_doc[chunk.doc_id] += unpack_token_ids(chunk.ids)
    assert token_ids_by_doc == {
        i: compute_expected_token_ids(tokenizer, text, 1)
        for i, text in enumerate(texts)
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 128 and sum(
        sequence_lengths.values()
    ) > 0.98 * 128 * len(sequence_lengths)


@pytest.mark.parametrize("words, padding", [(3, 0), (4, 11), (15, 0)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, tokenizer, words, padding
):
    chunks_df = pack_documents(documents(spark, [" a" * words]), capacity=16)
    (sequence,) = assemble_sequences(chunks_df, capacity=16, pad_id=300).collect()
    assert (
        unpack_token_ids(sequence.ids)
        == compute_expected_token_ids(tokenizer, " a" * words, 1) + [300] * padding
    )
