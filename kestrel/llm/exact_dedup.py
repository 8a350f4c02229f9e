"""Exact de-duplication against a lasting index of text digests.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest.
New documents are reduced to digests, copies among them are summed up, and a
sort-merge anti-join finds the digests that the index lacks; these are appended.
Neither side of that join is shuffled twice: the new digests are dealt out the
way the index is stored, and the index is read in place.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import stored
from kestrel.session import work_dir

#: Files per append, and tasks of the anti-join. An index keeps the number it was made with.
BUCKETS = 64


def open_index(spark: SparkSession, path: str, buckets: int = BUCKETS) -> str:
    """The name of the digest table in `path`; an empty one is made there if there is none."""
    name = f"text_digests_{sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def exact_duplicates(docs: DataFrame, index_path: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Decide which documents stay, and add the new texts to the index.

    Texts are equal if they are identical, unchanged; null counts as empty. Of
    equal new texts the one with the largest doc_id stays, unless the index
    holds the text already: then none does, and keep_id names the document that
    brought it in. Returns one row per row of `docs`: doc_id, keep_id,
    group_size (equal texts in `docs`), kept, text_sha256. Other columns are
    ignored. Without `index_path` the index is a new, empty one.
    """
    spark = docs.sparkSession
    table = open_index(spark, index_path or work_dir(spark, "text-digests"), buckets)
    digest = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256))
    digests = stored(docs.select("doc_id", digest.alias("digest")), "document-digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("newest"), F.count("*").alias("group_size"))
    groups = stored(groups, "digest-groups")

    known = spark.table(table).select("digest")
    fresh = groups.select("digest", F.col("newest").alias("keep_id"))
    fresh = fresh.repartition(buckets, "digest").join(known.hint("merge"), "digest", "left_anti")
    fresh.sortWithinPartitions("digest").write.insertInto(table)

    keepers = groups.join(spark.table(table), "digest")
    # Copies of one text may be a large share of all rows: both sides are shuffled here, so that Spark can split them.
    keepers = stored(keepers, "keepers")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return digests.join(keepers, "digest").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
