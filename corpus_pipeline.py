"""From raw documents to token ids: filter, de-duplicate, decontaminate and encode a corpus.

    corpus_pipeline.run(spark, "/data/corpus")

reads documents, labels and benchmark from the folder. Each stage works on all
that the one before it kept, and its result is stored as Parquet in the shared
checkpoint folder, so that a lost executor costs no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import bpe, decontamination, exact_dedup, near_dedup, toxicity
from kestrel.llm.queries import TOKENIZER
from kestrel.llm.text import stored
from kestrel.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id was not rejected, all columns unchanged."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones does not find toxic; all, if nothing could be learnt."""
    model = toxicity.learn(docs, read_table(spark, folder, "labels"))
    if model.constant:
        return docs
    return without(docs, toxicity.score_documents(docs, model).where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80% of its shingles."""
    return without(docs, near_dedup.near_duplicates(docs).where("not kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return without(docs, decontamination.contaminated_passages(docs, read_table(spark, folder, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    encoded = bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
