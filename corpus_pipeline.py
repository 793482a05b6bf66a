"""From raw documents to packed training sequences: the stages that a corpus goes through, in order.

Each stage takes the session, the documents that the one before it left, and the folder of the tables. What it
returns is written as Parquet, and the next stage reads that. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import credentials, languages, near_text, packing, repeats
from tributary.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that have a language; texts that are null or without a letter go.

    If no document is labelled, no language can be learned, and all texts with a letter stay.
    """
    known = languages.learn(docs)
    if not known.names:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = languages.identify(docs, known).filter(F.col("lang_pred") != languages.UNDETERMINED)
    return docs.join(found.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, alike by 80 % and more: that with the smallest id."""
    kept = near_text.near_duplicates(docs, percent=80).filter("kept")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages of 100 bytes and more that stand earlier; characters cut in two go as well.

    Documents of which nothing is left go.
    """
    cut = repeats.remove_repeats(docs).select("doc_id", F.struct("kept", "n_removed").alias("_left"))
    whole = F.col("_left.n_removed") == 0
    text = F.when(whole, F.col("text")).otherwise(F.col("_left.kept"))
    left = docs.join(cut, "doc_id").withColumn("text", text).filter(whole | (F.length(F.trim("text")) > 0))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a mark in the place of every secret."""
    return credentials.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("repeats", without_repeats),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents of a folder and returns what the last one gives."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
