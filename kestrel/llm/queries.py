"""The text operators over a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (
    bpe, decontamination, embedding_dedup, exact_dedup, html_text, language_model, licenses, near_dedup, source_audit, substrings, toxicity, url_filter,
)
from kestrel.llm.text import held_out
from kestrel.sources.tables import read_table

#: Host, start of path, and verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a model that saw no label of the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id", 5, 0))
    scores = toxicity.score_documents(docs, toxicity.learn(docs, labels))
    return scores.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items found."""
    found = decontamination.contaminated_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("n_equal").alias("n_equal")
    )


TOKENIZER = "word_bpe_49k.json"


def token_digests(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text they decode to.

    The tokenizer folder is that of the environment variable TOKENIZER_DIR by default.
    """
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER)
    encoded = bpe.encode_documents(read_table(spark, folder, "documents"), file)
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies, and which copy stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents declare."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their shingles."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), similarity=0.85)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return embedding_dedup.near_embeddings(read_table(spark, folder, "embeddings"))


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of each source departs from other sources and from its language."""
    return source_audit.source_divergence(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article on each web page, and its length."""
    return html_text.main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is under a model of six sevenths of the documents."""
    docs = read_table(spark, folder, "documents")
    scores = language_model.score_texts(docs, ~held_out("doc_id", 7, 2))
    return scores.withColumn("held_out", held_out("doc_id", 7, 2)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that stand earlier in the corpus."""
    left = substrings.without_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address may be used, and by which rule."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
