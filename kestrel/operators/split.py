"""Reproducible stratified train / validation / test split.

Sizes follow a fixed rule: test takes ceil(0.2 n) rows, validation ceil(0.2 m)
of the remaining m, each sharing fraud rows in proportion (rounded half up).
Within each class, rows are ordered by a seeded 64-bit hash of their key and
dealt to test, then validation, then train. The order depends only on the seed
and the key, so the split never changes with partitioning or file order, and
no window ever holds a whole class in one task.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel import spec

SPLITS = ["train", "validation", "test"]
#: Leading bits of the hash that number a class's buckets.
BITS = 12


def _half_up(num: int, den: int) -> int:
    """round(num / den) with halves rounded up, in exact integers."""
    return (2 * num + den) // (2 * den)


def split_plan(
    n: int, positives: int, test_share: float = spec.TEST_SHARE, validation_share: float = spec.VALIDATION_SHARE
) -> dict[str, tuple[int, int]]:
    """{split: (rows, positives)} as the rule fixes them."""
    if n == 0:
        return {s: (0, 0) for s in SPLITS}
    t = math.ceil(test_share * n)
    tp = _half_up(positives * t, n)
    m = n - t
    q = positives - tp
    v = math.ceil(validation_share * m) if m > 0 else 0
    vp = _half_up(q * v, m) if m > 0 else 0
    return {"test": (t, tp), "validation": (v, vp), "train": (m - v, q - vp)}


def class_counts(rows: DataFrame, label: str = spec.LABEL) -> tuple[int, int]:
    """(n, positives) of the rows; an aggregate of two numbers."""
    r = rows.agg(F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("p")).first()
    return int(r["n"]), int(r["p"])


def split_sizes(spark: SparkSession, rows: DataFrame, label: str = spec.LABEL) -> DataFrame:
    n, p = class_counts(rows, label)
    plan = split_plan(n, p)
    data = [(s, plan[s][0], plan[s][1], plan[s][0] - plan[s][1]) for s in SPLITS]
    return spark.createDataFrame(data, "split string, rows bigint, positives bigint, negatives bigint")


def stratified_split(rows: DataFrame, key: str = "txn_id", label: str = spec.LABEL, seed: int = spec.SEED) -> DataFrame:
    """Add ``split`` to every row (rows are trainable, one per key, labels 0 or 1).

    Each class is ordered by (seeded hash, key). The hash's top bits cut that
    order into equal buckets, and the buckets' counts tell how many rows there are and
    in which buckets the class's two cutoffs lie. Only the keys of those (at most four) are ranked one
    by one, to find the last row before each cutoff. All rows are then assigned by
    comparing them with these, without a shuffle.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    # Arithmetic shift keeps the order of the signed hash; the offset makes buckets non-negative.
    hashed = rows.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - BITS) + (1 << (BITS - 1)))
    counts = sorted((r[label], r["_b"], r["_n"]) for r in hashed.groupBy(label, "_b").agg(F.count("*").alias("_n")).collect())
    plan = split_plan(sum(size for *_, size in counts), sum(size for c, _, size in counts if c == 1))
    test = {1: plan["test"][1], 0: plan["test"][0] - plan["test"][1]}
    val = {1: plan["validation"][1], 0: plan["validation"][0] - plan["validation"][1]}
    # The bucket that holds each cutoff's last row, and the rows before that bucket.
    cutoffs = {(c, part): cut for c in (0, 1) for part, cut in (("test", test[c]), ("validation", test[c] + val[c])) if cut}
    places, start = {}, {0: 0, 1: 0}
    for c, b, size in counts:
        places |= {(k, part): (b, start[c]) for (k, part), cut in cutoffs.items() if k == c and start[c] < cut <= start[c] + size}
        start[c] += size

    def per_class(values: dict[int, Column]) -> Column:
        return F.when(F.col(label) == 1, values[1]).otherwise(values[0])

    def bucket(part: str) -> Column:
        return per_class({c: F.lit(places.get((c, part), (-1, 0))[0]) for c in (0, 1)})

    b = F.col("_b")
    on_edge = (b == bucket("test")) | (b == bucket("validation"))
    first = {c: F.lit(0) for c in (0, 1)}
    for (c, _), (at, start) in places.items():
        first[c] = F.when(b == at, F.lit(start)).otherwise(first[c])
    rank = per_class(first) + F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key))
    # Buckets depend on the key alone, so other buckets' rows are left out before repeated keys are looked for.
    near = F.col("_b").isin(sorted({b for b, _ in places.values()}))
    ranked = hashed.filter(near & on_edge).select(label, "_h", key, rank.alias("_rank"))
    is_last = [(F.col(label) == c) & (F.col("_rank") == cut) for (c, _), cut in cutoffs.items()]
    last = {(r[label], r["_rank"]): (r["_h"], r[key]) for r in ranked.filter(reduce(or_, is_last, F.lit(False))).collect()}

    def up_to(part: str) -> Column:
        """The row is not behind the last one that its class deals to `part` or before."""
        found = {c: last.get((c, cutoffs.get((c, part)))) for c in (0, 1)}
        kind = rows.schema[key].dataType
        return per_class({
            c: F.lit(False) if at is None else F.struct("_h", key) <= F.struct(F.lit(at[0]).cast("long").alias("_h"), F.lit(at[1]).cast(kind).alias(key))
            for c, at in found.items()
        })

    dealt = F.when(up_to("test"), "test").when(up_to("validation"), "validation").otherwise("train")
    return hashed.withColumn("split", dealt).drop("_h", "_b")


def write_splits(split_rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save the split rows, features and label together, partitioned by split (to a new folder)."""
    split_rows.write.mode("errorifexists").partitionBy("split").format(fmt).save(path)
