"""Allow and block lists for URLs, screened by a blocked Bloom filter.

A rule names a host and the start of a path. It fits its host and all its
subdomains if the URL's path starts with the rule's. The addresses that could
be listed for a URL are its host and parent domains, each with the starts of
its path. A Bloom filter whose bits for one key all lie in one 256-bit block
turns nearly all of them away; what passes meets the rules in an exact join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import lower_latin

#: Filter bits per rule, and bits set for each rule within its block.
BITS_PER_RULE = 16
BITS_SET = 8
WORDS = 4
#: Up to this many 40-byte blocks (20 MB) the filter goes to every task; a larger one is joined by block.
BROADCAST_BLOCKS = 500_000


def address(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty without '://'."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)\z", 1)
    host = lower_latin(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1))
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def key_bits(host: str, path: str, blocks: int) -> tuple[Column, list[Column]]:
    """A key's block, and its bits in each 64-bit word of the block."""
    block = F.pmod(F.xxhash64(host, path), F.lit(blocks))
    places = [F.pmod(F.xxhash64(F.lit(k), host, path), F.lit(64 * WORDS)) for k in range(BITS_SET)]
    shifted = lambda place, word: F.when(
        F.floor(place / 64) == word, F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    ).otherwise(F.lit(0).cast("long"))
    return block, [reduce(Column.bitwiseOR, (shifted(p, w) for p in places)) for w in range(WORDS)]


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Find the rule that decides each URL.

    `pages` has a column url; `rules` has host, path and verdict, each pair of
    host and path once. The longest fitting rule wins (host and path together,
    then the longer host). Returns the rows of `pages` with host, path, rule
    (host followed by path, or null) and verdict added or replaced; `otherwise`
    is the verdict without a rule. A null URL has an empty host and path.
    """
    host, path = address(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    size, = rules.select(F.count("*")).first()
    blocks = max(1, size * BITS_PER_RULE // (64 * WORDS))
    block, words = key_bits("host", "path", blocks)
    bits = rules.select(block.alias("block"), *(w.alias(f"w{i}") for i, w in enumerate(words)))
    bits = bits.groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)))
    bits = F.broadcast(bits) if blocks <= BROADCAST_BLOCKS else bits

    urls = pages.select("host", "path").distinct()
    lengths = rules.select(F.length("path").alias("n")).distinct()
    lengths = lengths.agg(F.array_sort(F.collect_set("n")).alias("lengths"))  # at most one per path length
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = urls.join(F.broadcast(lengths)).withColumns({"parent": F.explode(parents)}).withColumn("start", F.explode(starts))
    keys = keys.select(F.col("host").alias("url_host"), F.col("path").alias("url_path"), F.col("parent").alias("host"), F.col("start").alias("path"))
    block, words = key_bits("host", "path", blocks)
    keys = keys.withColumns({"block": block} | {f"k{i}": w for i, w in enumerate(words)})
    inside = reduce(Column.__and__, (F.col(f"k{i}").bitwiseAND(F.col(f"w{i}")) == F.col(f"k{i}") for i in range(WORDS)))
    possible = keys.join(bits, "block").where(inside).select("url_host", "url_path", "host", "path")

    hits = possible.join(rules.select("host", "path", "verdict"), ["host", "path"])
    rank = F.struct(F.length("host") + F.length("path"), F.length("host"))
    best = hits.groupBy("url_host", "url_path").agg(
        F.max_by(F.struct(F.concat("host", "path").alias("rule"), "verdict"), rank).alias("best")
    )
    pages = pages.drop("rule", "verdict").join(
        best.withColumnsRenamed({"url_host": "host", "url_path": "path"}), ["host", "path"], "left"
    )
    verdict = F.coalesce("best.verdict", F.lit(otherwise))
    return pages.withColumns({"rule": F.col("best.rule"), "verdict": verdict}).drop("best")
