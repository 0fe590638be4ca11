"""Small test corpora. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.operators.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÉTÉ été İstanbul ß 😀😀 漢字, \x00nul\x1f. it's  <|endoftext|> end\n\n Next \n",
    "line\r\nline\r\n\nline line\x85 ",
    "a" * 700,
    "ab cd " * 200,
]


def generate_text(seed: int, num_words: int = 60, line_words: int = 12) -> str:
    """Generate lines of random words. Different seeds produce unrelated texts."""
    rng = Random(seed)
    words = [
        "".join(rng.choices("aeioulmnrstñ", k=rng.randint(4, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, num_words, line_words)
    )


def documents(spark: SparkSession, texts, sources=None) -> DataFrame:
    """Build a documents DataFrame from a list of texts or a dict of texts keyed by ``doc_id``."""
    texts_by_id = texts if isinstance(texts, dict) else dict(enumerate(texts))
    sources = sources or ["web"] * len(texts_by_id)
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for (doc_id, text), source in zip(texts_by_id.items(), sources)
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def make_dirty_documents(docs: DataFrame) -> DataFrame:
    """Duplicate every document, then add rows with null IDs and columns with conflicting names."""
    conflicting_columns = (
        "document start stop length count word words line lines host path found values gaps pool "
        "fingerprint node anchor suspects hash size kept n_words score toxic a.b"
    ).split()
    null_id_docs = docs.limit(2).withColumn("doc_id", F.lit(None).cast("long"))
    return (
        docs.union(docs)
        .union(null_id_docs)
        .withColumns({name: F.lit("x") for name in conflicting_columns})
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting one row per document."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
