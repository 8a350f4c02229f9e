"""Content fingerprints of data snapshots that do not depend on row order.

Each row is hashed over all columns (with a null marker per column, so null,
NaN and the infinities are all distinct values) by two salted 64-bit hashes.
The per-snapshot sums of those hashes, exact as decimal(38,0), are a multiset
digest: any row order, file layout or partitioning gives the same sums, and
changing, adding, removing or repeating a row changes them. The sums and the
row count are folded into one SHA-256 text.

For whole files, ``file_digests`` gives the ordinary SHA-256 of each file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def row_hashes(columns: Sequence[str]) -> tuple[Column, Column]:
    parts = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(F.lit("fingerprint-a"), *parts), F.xxhash64(F.lit("fingerprint-b"), *parts)


def snapshot_fingerprints(df: DataFrame, group: str = "snapshot", key: str = "txn_id") -> DataFrame:
    """One row per snapshot: rows, distinct keys and the order-free fingerprint."""
    columns = sorted(df.columns)
    ha, hb = row_hashes(columns)
    big = "decimal(38,0)"
    agg = df.groupBy(group).agg(
        F.count("*").alias("rows"),
        F.countDistinct(key).alias("distinct_txns"),
        F.sum(ha.cast(big)).alias("_a"),
        F.sum(hb.cast(big)).alias("_b"),
    )
    text = F.concat_ws(":", F.col("rows").cast("string"), F.col("_a").cast("string"), F.col("_b").cast("string"))
    return agg.select(group, "rows", "distinct_txns", F.sha2(text, 256).alias("fingerprint"))


def file_digests(spark: SparkSession, path: str) -> DataFrame:
    """SHA-256 of each file under `path` (files up to 2 GiB, the binary file source's limit)."""
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "length", F.sha2(F.col("content"), 256).alias("sha256"))
