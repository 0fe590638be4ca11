"""Tests for document quality metrics and per-host boilerplate removal."""

import re
from collections import Counter
from random import Random

from quakehouse.llm.line_quality import (
    QualityThresholds,
    evaluate_document_quality,
    add_text_metrics,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    make_dirty_documents,
)


def test_metrics_for_edge_case_long_and_duplicate_rows(spark):
    texts = [
        None,
        "",
        "a#\x0b😀|\n \na#\x0b😀|\n \n",
        "a b c d e x a b c d e y",
        "a " * 6,
    ]
    rows = collect_by_doc_id(
        evaluate_document_quality(
            make_dirty_documents(documents(spark, [*texts, generate_text(1, 30_000)]))
        )
    )
    assert [tuple(rows[doc_id][1:8]) for doc_id in range(5)] == [
        (0, 0, 0, 0, 0, True, False),
        (0, 0, 0, 0, 0, True, False),
        (4, 8, 4, 1, 0, True, False),
        (12, 12, 0, 0, 10, True, False),
        (6, 6, 0, 0, 6, True, False),
    ]
    assert len(rows) == 6 and rows[0].cleaned_text is None
    assert (rows[5].n_words, rows[5].kept) == (30_000, True)


def test_counts_repeated_words_in_very_long_text(spark):
    text = " ".join([generate_text(1), generate_text(2, 300_000), generate_text(1)])
    (row,) = (
        add_text_metrics(documents(spark, [text]), window_words=5)
        .drop("text")
        .collect()
    )
    assert (row.n_words, row.n_repeat_words) == (300_120, 120)


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(
    spark, many_partitions
):
    footer = generate_text(99, 40, line_words=40)
    texts = [f"Page {i}  of 12\n\n{generate_text(i)}\n{footer}" for i in range(6)]
    texts += [
        f"PAGE 7 of 9\n{generate_text(7, 11)}\n{footer}",
        f"{generate_text(8)}\n{footer}",
    ]
    texts += [
        f"{generate_text(9)}\n"
        + "\n".join(f"Menu\n{generate_text(20 + i)}" for i in range(8))
    ]
    rows = collect_by_doc_id(
        evaluate_document_quality(documents(spark, texts, [None] * 7 + ["other", None]))
    )
    assert [rows[doc_id].cleaned_text for doc_id in range(6)] == [
        f"\n{generate_text(i)}" for i in range(6)
    ]
    assert (rows[0].n_removed_lines, rows[0].n_removed_words, rows[0].kept) == (
        2,
        44,
        True,
    )
    assert (rows[6].base_failed, rows[6].kept) == (False, False)
    assert all(
        rows[doc_id].kept and rows[doc_id].cleaned_text == texts[doc_id]
        for doc_id in (7, 8)
    )


def test_keeps_lines_that_do_not_exceed_max_line_share(spark):
    texts = [generate_text(i) + ("\nSubscribe" if i < 6 else "") for i in range(12)]
    result_df = evaluate_document_quality(
        documents(spark, texts), limits=QualityThresholds(max_line_share=0.5)
    )
    assert not any(row.n_removed_lines for row in result_df.collect())


def test_exact_duplicates_are_not_treated_as_boilerplate(spark, many_partitions):
    texts = [f"{generate_text(seed)}\nSubscribe" for seed in [*range(6), *[99] * 40]]
    rows = collect_by_doc_id(evaluate_document_quality(documents(spark, texts)))
    assert len(rows) == len(texts) and all(row.kept for row in rows.values())
    assert {rows[doc_id].cleaned_text for doc_id in range(6, len(texts))} == {
        generate_text(99)
    }


def test_cleaned_texts_match_brute_force(spark, many_partitions):
    rng = Random(0)
    sample_lines = [
        "",
        " ",
        "Page 1",
        "PAGE  22",
        *[generate_text(i, 4) for i in range(12)],
    ]
    texts = [
        "\n".join(rng.choices(sample_lines, k=rng.randint(1, 6))) for _ in range(150)
    ]
    texts += texts[:3] * 25 + EDGE_CASE_TEXTS
    hosts = rng.choices(["a", "a", "b", None], k=len(texts))

    def normalize(line: str) -> bytes:
        return b" ".join(re.sub("[0-9]+", "0", line).lower().encode().split())

    distinct_docs = [
        (host, frozenset(map(normalize, text.split("\n"))) - {b""})
        for host, text in {(host, text or "") for host, text in zip(hosts, texts)}
    ]
    docs_per_host = Counter(host for host, _ in distinct_docs)
    line_counts = Counter(
        (host, line) for host, lines in distinct_docs for line in lines
    )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if count > max(5, 0.25 * docs_per_host[key[0]])
    }
    expected = [
        text
        and "\n".join(
            line
            for line in text.split("\n")
            if (host, normalize(line)) not in boilerplate
        )
        for host, text in zip(hosts, texts)
    ]
    thresholds = QualityThresholds(max_line_share=0.25)
    rows = collect_by_doc_id(
        evaluate_document_quality(documents(spark, texts, hosts), limits=thresholds)
    )
    assert 0 < len(boilerplate) < len(line_counts)
    assert [rows[doc_id].cleaned_text for doc_id in range(len(texts))] == expected


def test_removes_rare_footer_from_large_host_and_keeps_near_duplicates(
    spark, many_partitions
):
    def make_near_duplicate(seed: int) -> str:
        rng = Random(seed)
        lines = [
            line.split()
            for line in generate_text(9_002, 400, line_words=50).split("\n")
        ]
        for line in rng.sample(lines, 5):
            line[rng.randrange(50)] = generate_text(seed, 1)
        return "\n".join(map(" ".join, lines))

    bodies = [generate_text(i) for i in range(11)]
    bodies += [generate_text(9_000)] * 30 + [
        f"{generate_text(9_001)}\n{generate_text(100 + i, 3)}" for i in range(20)
    ]
    texts_without_footer = [make_near_duplicate(i) for i in range(45)]
    texts_without_footer += [
        f"{generate_text(200 + i)}\nOnly ten pages say this" for i in range(10)
    ]
    texts_without_footer += [generate_text(1_000 + i, 12) for i in range(5_000)]
    texts = [f"{body}\nAll rights reserved." for body in bodies] + texts_without_footer
    rows = collect_by_doc_id(evaluate_document_quality(documents(spark, texts)))
    assert [
        rows[doc_id].cleaned_text for doc_id in range(len(texts))
    ] == bodies + texts_without_footer
    assert all(row.kept for row in rows.values())


def test_removes_rare_footer_from_short_pages_with_large_template(spark):
    template = generate_text(9_000, 200)
    footer = generate_text(9_001, 30, line_words=30)
    bodies = [generate_text(i, 20) for i in range(1_500)]
    texts = [
        f"{template}\n{body}" + f"\n{footer}" * (i < 12)
        for i, body in enumerate(bodies)
    ]
    rows = collect_by_doc_id(evaluate_document_quality(documents(spark, texts)))
    assert [rows[doc_id].cleaned_text for doc_id in range(len(texts))] == bodies


def test_template_pages_differing_only_in_numbers_count_as_distinct(spark):
    texts = [f"Item {i} costs {7 * i} euros\n{generate_text(0)}" for i in range(8)]
    rows = evaluate_document_quality(documents(spark, texts)).collect()
    assert [(row.kept, row.cleaned_text) for row in rows] == [(False, "")] * 8
