"""Splits, scaling, weights, logistic fit, selection and promotion."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.operators import selection, split, training


def test_split_rule_sizes_of_a_large_table():
    plan = split.split_plan(284_807, 492)
    assert plan["train"] == (182_276, 315)
    assert plan["validation"] == (45_569, 79)
    assert plan["test"] == (56_962, 98)


def keyed(spark, n, p, seed=5):
    rnd = random.Random(seed)
    ids = rnd.sample(range(10**9), n)
    return spark.createDataFrame([(i, 1 if k < p else 0) for k, i in enumerate(ids)], "txn_id long, Class int")


def test_split_is_stratified_complete_and_stable(spark):
    df = keyed(spark, 1000, 37)
    a = {r["txn_id"]: r["split"] for r in split.stratified_split(df).collect()}
    b = {r["txn_id"]: r["split"] for r in split.stratified_split(df.repartition(7).orderBy(F.rand(1))).collect()}
    assert a == b and len(a) == 1000
    plan = split.split_plan(1000, 37)
    rows = split.stratified_split(df).groupBy("split").agg(F.count("*").alias("n"), F.sum("Class").alias("p")).collect()
    assert {r["split"]: (r["n"], r["p"]) for r in rows} == plan


def test_number_of_buckets_changes_no_split(spark, monkeypatch):
    df, found = keyed(spark, 900, 40), []
    for bits in (1, split.BITS):
        monkeypatch.setattr(split, "BITS", bits)
        found.append({r["txn_id"]: r["split"] for r in split.stratified_split(df).collect()})
    assert found[0] == found[1]


def test_scaling_uses_population_deviation_and_constant_columns(spark):
    cols = ", ".join(f"{f} double" for f in spec.FEATURES)
    rows = [tuple([float(i)] + [0.0] * 28 + [5.0]) for i in range(4)]
    df = spark.createDataFrame(rows, cols)
    sc = training.scaling(df)
    assert sc["Time"] == (1.5, pytest.approx(math.sqrt(1.25)))
    assert sc["Amount"] == (5.0, 1.0)  # constant column keeps scale 1
    assert sc["V3"] == (0.0, 1.0)


def numpy_logistic(x, y, w):
    """Newton's method on Σ w·log-loss + ½‖β‖² (intercept free)."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1])
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (p - y)) + pen @ beta
        hess = xb.T @ (xb * (w * p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_direct_solve(spark):
    rnd = np.random.default_rng(1)
    n = 400
    x = rnd.normal(size=(n, len(spec.FEATURES)))
    x[:, 0] = rnd.uniform(0, 1000, n)  # Time
    x[:, -1] = rnd.lognormal(3, 1, n)  # Amount
    y = (x[:, 1] + x[:, 2] + rnd.normal(size=n) > 2.0).astype(int)
    cols = ", ".join(f"{f} double" for f in spec.FEATURES)
    df = spark.createDataFrame([tuple(map(float, r)) + (int(c),) for r, c in zip(x, y)], cols + ", Class int")
    terms = training.fit_logistic(df)
    xs = x.copy()
    for j, f in enumerate(spec.FEATURES):
        xs[:, j] = (x[:, j] - terms.center[f]) / terms.scale[f]
    counts = {0: int((y == 0).sum()), 1: int((y == 1).sum())}
    w = np.where(y == 1, n / (2 * counts[1]), n / (2 * counts[0]))
    beta = numpy_logistic(xs, y, w)
    assert terms.intercept == pytest.approx(beta[0], rel=1e-4, abs=1e-6)
    for j, f in enumerate(spec.FEATURES):
        assert terms.weight[f] == pytest.approx(beta[j + 1], rel=1e-4, abs=1e-6)


def runs_frame(spark, rows):
    return spark.createDataFrame(
        rows,
        "job_id string, run_id string, candidate string, candidate_order int, ended_at timestamp, "
        "val_pr_auc double, val_f1 double, val_recall double, val_precision double",
    )


def test_gates_outrank_pr_auc(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    df = runs_frame(
        spark,
        [
            ("j", "a", spec.LOGISTIC, 1, t, 0.9, 0.7, 0.7, 0.8),
            ("j", "b", spec.FOREST, 2, t, 0.8, 0.6, 0.9, 0.3),
        ],
    )
    w = selection.select_candidate(df).first()
    assert (w["winner_run_id"], w["reason"], w["eligible"]) == ("b", "passed_gates", True)


def test_full_tie_goes_to_first_declared_and_none_pass(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    df = runs_frame(
        spark,
        [("j", "b", spec.FOREST, 2, t, 0.5, 0.5, 0.5, 0.1), ("j", "a", spec.LOGISTIC, 1, t, 0.5, 0.5, 0.5, 0.1)],
    )
    w = selection.select_candidate(df).first()
    assert (w["winner_run_id"], w["reason"], w["eligible"]) == ("a", "none_passed", False)


def test_promotion_sequence(spark):
    import datetime as dt

    rows = [
        (f"j{i}", f"r{i}", dt.datetime(2026, 1, 1 + i), pr, el)
        for i, (pr, el) in enumerate([(0.7, True), (0.9, False), (0.7, True), (0.6, True)])
    ]
    winners = spark.createDataFrame(rows, "job_id string, winner_run_id string, _ended_at timestamp, val_pr_auc double, eligible boolean")
    out = selection.champion_promotion(winners).orderBy("version").collect()
    assert [r["promoted"] for r in out] == [True, False, True, False]
    assert [r["champion_version"] for r in out] == [1, 1, 3, 3]


def test_logistic_on_labelled_rows_matches_direct_solve(spark, data_root):
    from kestrel.operators.validation import trainable_rows
    from kestrel.plans import training_jobs

    folder = f"{data_root}/sf0.01"
    got = {r["term"]: r for r in training_jobs.fit_logistic(spark, folder).collect()}
    rows = trainable_rows(spark.read.parquet(f"{folder}/card_txns.parquet")).toPandas()
    x = rows[spec.FEATURES].to_numpy(dtype=float)
    y = rows["Class"].to_numpy()
    xs = x.copy()
    for j, f in enumerate(spec.FEATURES):
        xs[:, j] = (x[:, j] - got[f]["center"]) / got[f]["scale"]
    n, p = len(y), int(y.sum())
    w = np.where(y == 1, n / (2 * p), n / (2 * (n - p)))
    beta = numpy_logistic(xs, y, w)
    assert got["intercept"]["weight"] == pytest.approx(beta[0], rel=1e-4, abs=1e-6)
    for j, f in enumerate(spec.FEATURES):
        assert got[f]["weight"] == pytest.approx(beta[j + 1], rel=1e-4, abs=1e-6), f
