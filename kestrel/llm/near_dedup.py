"""Near-duplicate documents by banded MinHash, odd sketches and a check on full shingle sets.

A document's set holds its distinct five-word shingles, A-Z lower-cased; a
shorter text counts as one shingle, and a text without words has an empty set
and no links. Two documents are linked if the Jaccard similarity of their sets
reaches the threshold.

* MinHash samples are cut into bands; documents that agree on a band share a
  bucket. The number of bands follows from the threshold and `MISS`, the chance
  that a pair right at the threshold shares no bucket.
* The same samples are folded into an odd sketch: each flips one bit of a
  bitmap. Two sketches differ in at most twice as many bits as samples differ,
  so the population count of their XOR screens pairs of a bucket. A second odd
  sketch, of the whole set, differs in no more bits than the sets have items in
  one only; it turns away most pairs just below the threshold and never a link.
* Documents with equal sets are one candidate. In a bucket, members are compared
  with a few hubs at a time, not all with all. Members of one component need no
  further comparison; while a bucket holds several components, members outside
  its largest one become the next hubs. When none is left, every pair that could
  still join two components has been compared. Rounds are few: a bucket is done
  at once unless its members number hundreds and differ from each other.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.text import map_texts, mix, stored, window_hashes, word_hashes

SHINGLE_WORDS = 5
BAND_ROWS = 4
#: Chance that a pair exactly at the threshold meets in no bucket, or is screened out by its sketches.
MISS = 1e-6
SKETCH_BITS = 256
SET_SKETCH_BITS = 1024
#: Comparisons within one bucket in the first round, and in each later one; a bucket gets one hub at least.
COMPARISONS = (64, 2_000_000)


def shingles(text: bytes) -> np.ndarray:
    """The sorted distinct shingle hashes of one text."""
    words = word_hashes(text, lower=True)
    if not len(words):
        return words
    return np.unique(window_hashes(words, tuple(range(min(SHINGLE_WORDS, len(words))))))


def bands_for(similarity: float) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - similarity**BAND_ROWS))


def most_flipped(similarity: float, samples: int) -> int:
    """Sketch bits in which a pair at the threshold differs at most, but for a chance of `MISS`."""
    chance, differing = 0.0, samples
    while differing and chance < MISS:
        chance += math.comb(samples, differing) * (1 - similarity) ** differing * similarity ** (samples - differing)
        differing -= 1
    return 2 * (differing + 1)


def odd_sketch(items: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap in which each item flips one bit."""
    places = (items % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


class Signer:
    """MinHash samples of a shingle set, as band keys and as an odd sketch."""

    def __init__(self, bands: int):
        random = np.random.default_rng(7)
        self.samples = bands * BAND_ROWS
        self.factors = random.integers(1, 2**32, self.samples, np.uint32) | np.uint32(1)
        self.shifts = random.integers(0, 2**32, self.samples, np.uint32)
        self.salts = random.integers(0, 2**63, self.samples, np.uint64)
        self.band_offsets = tuple(range(BAND_ROWS))

    def sign(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        short = (items >> np.uint64(32)).astype(np.uint32)
        least = np.full(self.samples, 2**32 - 1, np.uint32)
        for start in range(0, len(short), 2048):
            np.minimum(least, (short[start : start + 2048, None] * self.factors + self.shifts).min(axis=0), out=least)
        salted = mix(least.astype(np.uint64) + self.salts)
        keys = window_hashes(salted, self.band_offsets)[::BAND_ROWS]
        return keys.view(np.int64), odd_sketch(salted, SKETCH_BITS)


def signatures(docs: DataFrame, similarity: float) -> DataFrame:
    """One row per document: set size, digest of the set, band keys and odd sketches."""

    def work(batches):
        signer = Signer(bands_for(similarity))
        for ids, texts in batches:
            out = {"doc_id": ids, "n_shingles": [], "set_key": [], "bands": [], "sketch": [], "set_sketch": []}
            for text in texts:
                items = shingles(text)
                keys, sketch = signer.sign(items) if len(items) else (None, None)
                out["n_shingles"].append(len(items))
                out["set_key"].append(xxhash.xxh3_128_digest(items.tobytes()))
                out["bands"].append(keys)
                out["sketch"].append(sketch)
                out["set_sketch"].append(odd_sketch(items, SET_SKETCH_BITS))
            yield out

    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>, set_sketch array<long>"
    return map_texts(docs, schema, work)


def shingle_sets(docs: DataFrame) -> DataFrame:
    def work(batches):
        for ids, texts in batches:
            yield {"doc_id": ids, "items": [shingles(text).view(np.int64) for text in texts]}

    return map_texts(docs, "doc_id long, items array<long>", work)


def flipped(a: str, b: str, bits: int) -> Column:
    """Bits in which two odd sketches differ."""
    return reduce(Column.__add__, (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(bits // 64)))


def promising(similarity: float) -> Column:
    """Whether the sketches of a member and a hub allow a link."""
    percent = round(100 * similarity)
    few = most_flipped(similarity, bands_for(similarity) * BAND_ROWS)
    unshared = flipped("set_sketch", "hub_set_sketch", SET_SKETCH_BITS)
    return (flipped("sketch", "hub_sketch", SKETCH_BITS) <= few) & (
        (100 + percent) * unshared <= (100 - percent) * (F.col("n_shingles") + F.col("hub_n_shingles"))
    )


def confirmed(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(shingle_sets(docs.join(named, "doc_id", "left_semi")), "shingle-sets")
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("items").alias(f"items_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    common = F.size(F.array_intersect("items_a", "items_b"))
    union = F.size("items_a") + F.size("items_b") - common
    # Whole percents keep a pair right at the threshold out of floating-point trouble.
    return both.where(100 * common >= round(100 * similarity) * union).select("a", "b")


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Group near-duplicate documents.

    Returns one row per row of `docs`: doc_id, n_shingles (size of the set),
    component_id (smallest doc_id reachable over links, itself included) and
    kept (whether the document is that smallest one). Null texts count as
    empty; other columns are ignored.
    """
    signed = stored(signatures(docs, similarity), "signatures")
    full = signed.where("n_shingles > 0")
    leaders = full.groupBy("set_key").agg(F.min("doc_id").alias("leader"))
    band = F.posexplode("bands").alias("band", "value")
    buckets = full.join(leaders.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi").select("doc_id", band)
    buckets = buckets.select("doc_id", F.xxhash64("band", "value").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    sketches = full.select("doc_id", "n_shingles", "sketch", "set_sketch")
    members = stored(buckets.join(shared, "bucket").join(sketches, "doc_id"), "buckets")

    links = docs.sparkSession.createDataFrame([], "a long, b long")
    roots = docs.sparkSession.createDataFrame([], "node long, root long")
    done = members.select("bucket", "doc_id").limit(0)
    for turn in count():
        placed = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        placed = placed.withColumn("root", F.coalesce("root", "doc_id"))
        parts = placed.groupBy("bucket", "root").count().groupBy("bucket")
        parts = parts.agg(F.count("*").alias("n"), F.max_by("root", F.struct("count", "root")).alias("main")).where("n > 1")
        rest = placed.join(parts.select("bucket", "main"), "bucket").where("root <> main")
        rest = stored(rest.drop("main").join(done, ["bucket", "doc_id"], "left_anti"), "to-compare")
        if rest.isEmpty():
            break
        budget = F.greatest(F.lit(1), F.floor(COMPARISONS[min(turn, 1)] / F.col("members")))
        left = rest.groupBy("bucket").agg(F.count("*").alias("left"))
        hubs = rest.join(left, "bucket").where(F.pmod(F.xxhash64("doc_id", F.lit(turn)), "left") < budget)
        done = stored(done.union(hubs.select("bucket", "doc_id")), "compared")
        hub = hubs.select("bucket", *(F.col(c).alias(f"hub_{c}") for c in ("doc_id", "root", "n_shingles", "sketch", "set_sketch")))
        met = placed.alias("m").join(hub, (F.col("m.bucket") == hub.bucket) & (F.col("root") != F.col("hub_root")) & promising(similarity))
        pairs = met.select(F.least("hub_doc_id", "doc_id").alias("a"), F.greatest("hub_doc_id", "doc_id").alias("b"))
        pairs = stored(pairs.distinct(), "candidate-pairs")
        if not pairs.isEmpty():
            links = links.union(stored(confirmed(pairs, docs, similarity), "confirmed-links"))
            roots = stored(connected_components(links), "components")

    result = signed.join(leaders, "set_key", "left").join(roots.withColumnRenamed("node", "leader"), "leader", "left")
    group = F.when(F.col("n_shingles") > 0, F.coalesce("root", "leader")).otherwise(F.col("doc_id"))
    result = result.select("doc_id", "n_shingles", group.alias("component_id"))
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))
