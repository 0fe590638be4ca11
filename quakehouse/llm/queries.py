"""Queries that run each operator with production settings on a dataset directory's full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.llm.corpus import read_table
from quakehouse.llm.decontamination import find_contamination
from quakehouse.llm.language_model import LanguageModel
from quakehouse.llm.line_quality import evaluate_document_quality
from quakehouse.llm.packing import pack_documents
from quakehouse.llm.secret_examples import starter_findings
from quakehouse.llm.secret_scan import SecretForest, scan_secrets
from quakehouse.llm.simhash import near_duplicates
from quakehouse.llm.substring_dedup import deduplicate_substrings
from quakehouse.llm.token_store import read_tokens, write_tokens
from quakehouse.llm.toxicity import ToxicityChain
from quakehouse.llm.url_filter import (
    SITE_PRIORITY,
    filter_urls,
    host_word_rules,
    build_site_rules,
)
from quakehouse.operators.reuse import create_scratch_folder

# Site allow/block rules for the crawl, as (action, host and path) pairs.
SITE_POLICY = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return removal counts and a hash of each remaining text."""
    deduplicated = deduplicate_substrings(
        read_table(spark, sf_dir, "documents"), length=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and group (Hamming distance up to 4)."""
    docs = read_table(spark, sf_dir, "documents")
    groups = near_duplicates(docs, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate removal counts and ``kept`` flag."""
    quality = evaluate_document_quality(read_table(spark, sf_dir, "documents"))
    return quality.drop("cleaned_text", "document")


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a language model trained on a 90% split."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    model = LanguageModel.fit(docs.where(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token shards, then read them back for each document's offset, length and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_tokens(read_table(spark, sf_dir, "documents"), output_dir, end_id=0)
    tokenized_docs = read_tokens(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position."""
    pieces = pack_documents(
        read_table(spark, sf_dir, "documents"), capacity=2048, end_id=1
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return candidate and secret counts per document. Secrets are reported only as hashes."""
    forest = SecretForest.fit(starter_findings(spark))
    secrets = F.filter("findings", lambda finding: finding["is_secret"])
    return scan_secrets(read_table(spark, sf_dir, "documents"), forest).select(
        "doc_id",
        "n_candidates",
        "n_secrets",
        (F.col("n_secrets") > 0).alias("has_secret"),
        F.array_max("findings.probability").alias("max_probability"),
        F.transform(secrets, lambda secret: F.sha2(secret["value"], 256)).alias(
            "secrets_sha256"
        ),
        F.sha2("redacted_text", 256).alias("redacted_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's verdict from a matching site ``rule``, falling back to host keywords."""
    rules = build_site_rules(spark, SITE_POLICY).unionByName(host_word_rules(spark))
    is_site_rule = F.col("priority") == SITE_PRIORITY
    return filter_urls(read_table(spark, sf_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("host_word"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and return each document's probability per toxicity label."""
    docs = read_table(spark, sf_dir, "documents")
    return ToxicityChain.fit(docs, read_table(spark, sf_dir, "labels")).score(docs)
