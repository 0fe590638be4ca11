"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATASET OUTPUT

Each stage is written as Parquet to the shared checkpoint directory and read back by the next, so
losing an executor only reruns its active tasks. All stages but the last preserve the input columns.

Every stage tolerates dirty input. Extra columns pass through regardless of name, empty input yields
empty output, and texts are never truncated. Rows with a null id are dropped and the rest are
deduplicated by id, except in ``mask_secrets``, which processes every row as is. The quality rules
reject null and empty texts. If later stages receive them, they are treated as duplicates of each
other, match no benchmark item, contain no secrets, and are packed as just the end token id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.llm.corpus import (
    deduplicate_by_doc_id,
    read_table,
    unpack_with_text,
    pack_row,
)
from quakehouse.llm.decontamination import find_contamination
from quakehouse.llm.line_quality import evaluate_document_quality
from quakehouse.llm.packing import assemble_sequences, pack_documents
from quakehouse.llm.secret_examples import starter_findings
from quakehouse.llm.secret_scan import SecretForest, scan_secrets
from quakehouse.llm.simhash import near_duplicates
from quakehouse.operators.reuse import store
from quakehouse.session import build_session

# Documents with a higher fraction of contaminated words are dropped instead of trimmed.
MAX_CONTAMINATED_SHARE = 0.5


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, repetitive and heavily stripped documents."""
    return unpack_with_text(
        evaluate_document_quality(docs).where("kept"), "cleaned_text"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    clusters = near_duplicates(docs, shingle_words=4, max_distance=4)
    duplicate_ids = clusters.where(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    docs = deduplicate_by_doc_id(docs)
    rows = docs.select("doc_id", pack_row(docs).alias("document"))
    return rows.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti").select(
        "document.*"
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items and drop mostly contaminated documents."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    within_threshold = F.col("n_hit") <= MAX_CONTAMINATED_SHARE * F.col("n_words")
    return unpack_with_text(contamination.where(within_threshold), "cleaned_text")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    forest = SecretForest.fit(starter_findings(spark))
    return unpack_with_text(scan_secrets(docs, forest), "redacted_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into segments of 2,048-token sequences, with a checksum per segment."""
    return pack_documents(docs, capacity=2048, end_id=1).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents and return the packed segments."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = store(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    """Write a dataset's padded training sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "dataset", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.dataset)).write.parquet(args.output)


if __name__ == "__main__":
    main()
