"""Drift windows, drift scores, histograms and latency quantiles."""

import random

import pytest
from pyspark.sql import functions as F

from kestrel.functions.columns import drift_flag, drift_score
from kestrel.operators import drift, monitoring


def test_block_windows_equal_row_by_row(spark):
    rnd = random.Random(2)
    n = 1234
    rows = [("g", float(rnd.randint(0, 400)), i, float(rnd.randint(-50, 50)) / 8) for i in range(n)]
    df = spark.createDataFrame(rows, "grp string, t double, id long, x double")
    out = drift.rolling_means(df, ["grp"], "t", ["id"], ["x"], window=500, interval=100).collect()
    ordered = [r[3] for r in sorted(rows, key=lambda r: (r[1], r[2]))]
    got = {r["checkpoint"]: (r["window_rows"], r["current_mean"]) for r in out}
    assert sorted(got) == list(range(100, n + 1, 100))
    for k, (size, mean) in got.items():
        window = ordered[max(0, k - 500) : k]
        assert size == len(window)
        assert mean == pytest.approx(sum(window) / len(window), abs=1e-12)


def test_small_window_and_interval(spark):
    df = spark.createDataFrame([("g", float(i), i, float(i)) for i in range(1, 8)], "grp string, t double, id long, x double")
    out = sorted((r["checkpoint"], r["current_mean"]) for r in drift.rolling_means(df, ["grp"], "t", ["id"], ["x"], 4, 2).collect())
    assert out == [(2, 1.5), (4, 2.5), (6, 4.5)]


def test_drift_score_rules(spark):
    df = spark.createDataFrame(
        [(20.0, 10.0, 2.0), (10.0, 10.0, None), (10.0, 10.0, 0.0), (11.0, 10.0, 0.0), (float("nan"), 1.0, 1.0)],
        "cur double, ref double, std double",
    )
    s = df.select(drift_score(F.col("cur"), F.col("ref"), F.col("std")).alias("s"))
    got = s.select("s", drift_flag(F.col("s")).alias("f")).collect()
    assert (got[0]["s"], got[0]["f"]) == (5.0, True)
    assert (got[1]["s"], got[1]["f"]) == (None, False)
    assert (got[2]["s"], got[2]["f"]) == (0.0, False)
    assert got[3]["s"] == pytest.approx(1e9) and got[3]["f"]
    assert got[4]["f"] is False


def test_baseline_uses_sample_deviation(spark):
    df = spark.createDataFrame([(float(i),) * 6 for i in range(1, 5)], "Amount double, Time double, V1 double, V2 double, V3 double, V4 double")
    rows = drift.baseline_stats(df).collect()
    assert [r["feature"] for r in rows] == ["Amount", "Time", "V1", "V2", "V3", "V4"]
    assert rows[0]["std"] == pytest.approx(1.2909944487)
    one = drift.baseline_stats(df.limit(1)).first()
    assert one["std"] is None and one["rows"] == 1


def test_histogram_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(0.5,), (0.2,), (0.995,)], "fraud_probability double")
    h = {r["upper_bound"]: r for r in monitoring.cumulative_histogram(df, "fraud_probability", [0.25, 0.5, 0.99]).collect()}
    assert [h[b]["cumulative_count"] for b in (0.25, 0.5, 0.99, float("inf"))] == [1, 2, 2, 3]
    assert h[0.5]["total_count"] == 3 and h[0.5]["total_sum"] == pytest.approx(1.695)


def test_bucket_quantile_interpolates(spark):
    bounds = [0.1, 0.2, 0.5]
    df = spark.createDataFrame([([1, 3, 4, 4], 4), ([0, 0, 0, 5], 5), ([2, 2, 2, 2], 2)], "c array<long>, n long")
    got = [r[0] for r in df.select(monitoring.bucket_quantile(F.col("c"), F.col("n"), 0.5, bounds)).collect()]
    # rank 2 lies in (0.1, 0.2]: 0.1 + 0.1 * (2 - 1) / 2; the +inf bucket gives the largest bound.
    assert got[0] == pytest.approx(0.15)
    assert got[1] == 0.5
    assert got[2] == pytest.approx(0.05)
