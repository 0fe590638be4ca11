"""Dataset-level query tests and end-to-end pipeline tests."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quakehouse.llm import queries
from quakehouse.llm.__main__ import main
from quakehouse.operators.frames import create_local_df
from quakehouse.operators.reuse import materialize
from quakehouse.plain_sql import statement
from tests.comparison import assert_matches_sql, assert_same_table, connect
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    make_dirty_documents,
)

# Fake token, not a real credential.
LEAKED_SECRET = 'token = "3f9a1c07be52d8640a7e9b13c5f2d6a80e4b7c19"'
BENCHMARK_ITEM = generate_text(50, 20, line_words=20)
INPUT_TEXTS = [
    *[f"Home | About\n{generate_text(at)}" for at in range(6)],
    generate_text(10, 3_000),
    generate_text(10, 3_000),
    generate_text(10, 3_000) + " more",
    f"{generate_text(11)} {BENCHMARK_ITEM} {generate_text(12)}",
    f"{BENCHMARK_ITEM} indeed",
    f"{generate_text(13)} {LEAKED_SECRET}",
    *EDGE_CASE_TEXTS[:5],
    *EDGE_CASE_TEXTS[-2:],
]
EXPECTED_RETAINED_TEXTS = {
    **{doc_id: generate_text(doc_id) for doc_id in range(6)},
    6: generate_text(10, 3_000),
    9: f"{generate_text(11)}  {generate_text(12)}",
    11: f'{generate_text(13)} token = "[SECRET]"',
}


def write_dataset(spark, dataset_dir, texts: list, benchmark_items: list) -> str:
    tables = {
        "documents": documents(spark, texts),
        "benchmark": create_local_df(
            spark, enumerate(benchmark_items), "item_id LONG, text STRING"
        ),
        "labels": create_local_df(spark, [], "doc_id LONG, quality INT, toxic INT"),
        "pages": create_local_df(spark, [], "page_id LONG, url STRING, html STRING"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{dataset_dir}/{name}.parquet")
    return str(dataset_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_dataset(spark, tmp_path_factory.mktemp("no_corpus"), [], [])


@pytest.fixture(scope="module")
def planted_corpus(spark, tmp_path_factory) -> str:
    return write_dataset(
        spark, tmp_path_factory.mktemp("corpus"), INPUT_TEXTS, [BENCHMARK_ITEM]
    )


def test_document_metrics_match_sql(spark, sample_dir):
    result = queries.document_quality(spark, sample_dir)
    metrics_df = result.select(result.columns[:7])
    assert_matches_sql(metrics_df, statement("document_measures"), sample_dir)


def test_site_rules_match_sql(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(result, statement("site_rule_matches"), sample_dir)


def test_unigram_scores_match_sql_and_tree_model_scores_higher(spark, sample_dir):
    result = queries.language_scores(spark, sample_dir).toArrow()
    held_out_ids = [
        i for i in result["doc_id"].to_pylist() if zlib.crc32(str(i).encode()) % 10 == 0
    ]
    with connect(sample_dir) as conn:
        conn.register("held_out_ids", pa.table({"doc_id": held_out_ids}))
        expected = conn.sql(statement("unigram_scores")).to_arrow_table()
    assert_same_table(result.drop_columns("score"), expected)
    held_out = result.filter(result["held_out"])
    assert np.sum(held_out["score"].to_numpy()) > np.sum(
        held_out["base_score"].to_numpy()
    )


@pytest.mark.parametrize("query", [queries.document_quality, queries.leaked_secrets])
def test_native_queries_use_no_python_udfs(spark, planted_corpus, capsys, query):
    query(spark, planted_corpus).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.simhash_groups,
        queries.document_quality,
        queries.language_scores,
        queries.benchmark_overlap,
        queries.stored_tokens,
        queries.packed_pieces,
        queries.leaked_secrets,
        queries.url_verdicts,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, tokenizer_dir, query):
    assert query(spark, empty_corpus).collect() == []


def test_pipeline_packs_exactly_the_retained_texts(
    spark, planted_corpus, tokenizer_dir
):
    token_ids_by_doc = {}
    for chunk in corpus_pipeline.run(spark, planted_corpus).orderBy("start").collect():
        assert chunk.ids_crc32 == zlib.crc32(chunk.ids)
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == EXPECTED_RETAINED_TEXTS


def test_cli_writes_operator_output(spark, planted_corpus, tmp_path):
    main(
        ["contamination", "--dataset", planted_corpus, "--output", f"{tmp_path}/out"],
        spark,
    )
    assert (
        collect_by_doc_id(spark.read.parquet(f"{tmp_path}/out"))[9].cleaned_text
        == EXPECTED_RETAINED_TEXTS[9]
    )


def test_stages_preserve_schema_of_dirty_documents(spark, planted_corpus):
    docs = input_df = make_dirty_documents(documents(spark, INPUT_TEXTS))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, planted_corpus))
        assert docs.dtypes == input_df.dtypes
    actual = {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in collect_by_doc_id(docs).items()
    }
    assert actual == {
        doc_id: (text, len(text)) for doc_id, text in EXPECTED_RETAINED_TEXTS.items()
    }
