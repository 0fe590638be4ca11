"""Document helpers shared by all operators. A document is a row with ``doc_id`` and ``text``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a dataset folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null ``doc_id`` are dropped. Among rows that share an id, the one whose text sorts
    last is kept. The check for duplicates reads only the id column.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    if (
        docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .where(F.col("count") > 1)
        .isEmpty()
    ):
        return docs
    sort_key = F.struct("text", F.to_json(pack_row(docs)))
    deduplicated_df = docs.groupBy("doc_id").agg(
        F.max_by(pack_row(docs), sort_key).alias("document")
    )
    return deduplicated_df.select("document.*")


def encode_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate documents and select ``doc_id`` as a long and ``text`` as UTF-8 bytes."""
    return deduplicate_by_doc_id(docs).select(
        F.col("doc_id").cast("long"), utf8("text").alias("text")
    )


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct(
        *[docs["`" + name.replace("`", "``") + "`"] for name in docs.columns]
    )


def unpack_with_text(results_df: DataFrame, text_col: str) -> DataFrame:
    """Unpack the ``document`` struct, replacing its text with the column ``text_col``.

    If the documents have an ``n_chars`` column, it is recomputed for rows whose text changed.
    """
    doc_schema = results_df.schema["document"].dataType
    document = F.col("document").withField("text", F.col(text_col))
    if "n_chars" in doc_schema.names:
        is_unchanged = F.col(text_col).eqNullSafe(F.col("document.text"))
        length = F.length(text_col).try_cast(doc_schema["n_chars"].dataType)
        n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(length)
        document = document.withField("n_chars", n_chars)
    return results_df.select(document.alias("document")).select("document.*")
