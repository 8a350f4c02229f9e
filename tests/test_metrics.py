"""Threshold sweeps, confusion metrics and exact ranking metrics against brute force."""

import random

import pytest
from pyspark.sql import functions as F
from kestrel.operators.ordered import running_totals


def scored(spark, labels, scores):
    return spark.createDataFrame(
        [(i, l, s) for i, (l, s) in enumerate(zip(labels, scores))], "txn_id long, Class int, fraud_probability double"
    )


def brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def brute_ap(labels, scores):
    P = sum(labels)
    total = 0.0
    for s in sorted(set(scores), reverse=True):
        tp = sum(1 for l, x in zip(labels, scores) if x >= s and l == 1)
        fp = sum(1 for l, x in zip(labels, scores) if x >= s and l == 0)
        here = sum(1 for l, x in zip(labels, scores) if x == s and l == 1)
        total += here / P * tp / (tp + fp)
    return total


def test_running_totals_match_cumsum(spark):
    rnd = random.Random(11)
    rows = [(g, rnd.randint(0, 50), i, rnd.randint(1, 5)) for i in range(500) for g in ["a"] if True]
    rows += [("b", rnd.randint(0, 5), 1000 + i, 1) for i in range(100)]
    df = spark.createDataFrame(rows, "g string, k long, id long, v long")
    out = running_totals(df, ["g"], "k", ["v"], tiebreak=["id"], partitions=8).collect()
    for g in ["a", "b"]:
        mine = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1], r[2]))
        acc, expect = 0, {}
        for r in mine:
            acc += r[3]
            expect[r[2]] = acc
        got = {r["id"]: r["cum_v"] for r in out if r["g"] == g}
        assert got == expect


def test_running_totals_descending_and_skewed(spark):
    # One group holds nearly every row and most rows share one key value.
    rows = [("hot", 5.0 if i % 3 else float(i % 17), i) for i in range(900)] + [("cold", 1.0, 5000)]
    df = spark.createDataFrame(rows, "g string, k double, id long").withColumn("one", F.lit(1))
    out = running_totals(df, ["g"], "k", ["one"], tiebreak=["id"], descending=True, partitions=16).collect()
    hot = sorted([r for r in rows if r[0] == "hot"], key=lambda r: (-r[1], r[2]))
    expect = {r[2]: i + 1 for i, r in enumerate(hot)}
    assert {r["id"]: r["cum_one"] for r in out if r["g"] == "hot"} == expect
