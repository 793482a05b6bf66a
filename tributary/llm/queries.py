"""The operators over the tables of a folder, each with its production parameters.

Every function takes the session and the folder, reads its whole table, and returns a row per document, page or vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (credentials, fingerprints, infilling, languages, near_text, near_vectors, packing, periods, prefix_bpe, repeats,
                           reputation, scores, warc)
from tributary.session import scratch_path

#: Pages of these hosts and their subdomains are blocked or allowed whatever their reputation.
URL_RULES = [
    reputation.Rule("block", "net"),
    reputation.Rule("allow", "example.net", "/en/"),
    reputation.Rule("block", "example.com", "/de/"),
    reputation.Rule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1024 tokens: a row per piece, with its place."""
    return packing.pack_documents(_table(spark, folder, "documents"), packing.tokenizer_path())


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the bytes decoded from them."""
    return prefix_bpe.token_digests(_table(spark, folder, "documents"), prefix_bpe.rank_path())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts by kind, and the spans."""
    return credentials.span_report(credentials.secret_spans(_table(spark, folder, "documents")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited forms of them, with how alike they are."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_text.near_duplicates(_table(spark, folder, "documents"), percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What all documents lose if strings of 100 bytes that stand earlier are removed."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).drop("kept")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and reads their records back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of all documents under models learned from six sevenths of them."""
    return scores.score_documents(_table(spark, folder, "documents"), _fold(7) != 2)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.93."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"), least=0.93)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from the labels of two thirds of them."""
    docs = _table(spark, folder, "documents")
    known = languages.learn(docs.filter(_fold(3) != 1))
    return languages.identify(docs, known).withColumn("held_out", _fold(3) == 1).select("doc_id", "held_out", "lang_pred", "score")


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as fill-in-the-middle texts: form, cuts, and digests of the texts and of what they are restored to."""
    texts = infilling.fill_in_middle(_table(spark, folder, "documents"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infilling.restored(), 256).alias("restored_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules above and by the reputation of its host."""
    return reputation.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, its longest one, and digests of all runs and of the text without repetitions."""
    found = periods.periodic_runs(docs)
    longest = F.get(F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"])
                                 .when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]).cast("int")), 0)
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                    F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
