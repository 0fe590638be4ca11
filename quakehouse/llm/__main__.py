"""Run one corpus operator on the tables of a dataset folder, and write its whole output."""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quakehouse.llm.corpus import read_table
from quakehouse.llm.decontamination import find_contamination
from quakehouse.llm.language_model import LanguageModel
from quakehouse.llm.line_quality import evaluate_document_quality
from quakehouse.llm.packing import assemble_sequences, pack_documents
from quakehouse.llm.secret_examples import starter_findings
from quakehouse.llm.secret_scan import SecretForest, scan_secrets
from quakehouse.llm.simhash import near_duplicates
from quakehouse.llm.substring_dedup import deduplicate_substrings
from quakehouse.llm.token_store import write_tokens
from quakehouse.llm.toxicity import ToxicityChain
from quakehouse.llm.url_filter import filter_urls, host_word_rules
from quakehouse.session import build_session

OPERATORS = (
    "repeats",
    "near-duplicates",
    "quality",
    "scores",
    "contamination",
    "tokens",
    "sequences",
    "secrets",
    "urls",
    "toxicity",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the operator specified on the command line."""
    parser = ArgumentParser(prog="quakehouse.llm", description=__doc__)
    parser.add_argument("operator", choices=OPERATORS)
    parser.add_argument("--dataset", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument("--tokenizer", help="file of the tokenizers library")
    parser.add_argument("--findings", help="Parquet table of labelled secret findings")
    parser.add_argument("--url-rules", help="Parquet table of URL pattern rules")
    args = parser.parse_args(argv)

    spark = spark or build_session()
    load_table = partial(read_table, spark, args.dataset)
    load_docs = partial(load_table, "documents")
    if args.operator == "tokens":
        write_tokens(load_docs(), args.output, args.tokenizer)
        return

    def read_or_default(
        path: str | None, default: Callable[[SparkSession], DataFrame]
    ) -> DataFrame:
        return spark.read.parquet(path) if path else default(spark)

    def fit_secret_forest() -> SecretForest:
        return SecretForest.fit(read_or_default(args.findings, starter_findings))

    def deduplicate_docs() -> DataFrame:
        df = deduplicate_substrings(load_docs(), whole_characters=True)
        return df.withColumn("text", df["kept"].cast("string")).drop("kept")

    handlers = {
        "repeats": deduplicate_docs,
        "near-duplicates": lambda: near_duplicates(load_docs()),
        "quality": lambda: evaluate_document_quality(load_docs()),
        "scores": lambda: LanguageModel.fit(load_docs()).score(load_docs()),
        "contamination": lambda: find_contamination(
            load_docs(), load_table("benchmark")
        ),
        "sequences": lambda: assemble_sequences(
            pack_documents(load_docs(), 2048, args.tokenizer)
        ),
        "secrets": lambda: scan_secrets(load_docs(), fit_secret_forest()),
        "urls": lambda: filter_urls(
            load_table("pages"), read_or_default(args.url_rules, host_word_rules)
        ),
        "toxicity": lambda: ToxicityChain.fit(load_docs(), load_table("labels")).score(
            load_docs()
        ),
    }
    handlers[args.operator]().drop("document").write.parquet(args.output)


if __name__ == "__main__":
    main()
