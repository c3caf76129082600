"""Ready-made queries over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import near_duplicates as near
from cinerank.llm import (decontamination, fingerprints, packing, passages, pieces, quality, secret_scan, urls, vectors,
                          web_text)

#: Hosts and paths to keep and to leave out.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text that they decode to."""
    encoded = pieces.encode_pieces(_table(spark, folder, "documents").select("doc_id", "text"))
    decoded = pieces.decode_pieces(encoded, into="decoded")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "decoded")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return vectors.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    extracted = web_text.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents")).drop("ids")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return urls.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def _held_out(doc_id: str = "doc_id"):
    """Ids whose labels are kept for measuring the classifier."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, learned from labels that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, folder, "labels"), learn_from=~_held_out())
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of 50 words or more from earlier ones, and a digest of the rest."""
    cut = passages.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among its near and exact copies."""
    return near.near_duplicate_classes(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "class_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are."""
    return fingerprints.fingerprints(_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of a benchmark, and a digest of the items that these come from."""
    found = decontamination.find_contamination(_table(spark, folder, "documents").select("doc_id", "text"),
                                               _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
