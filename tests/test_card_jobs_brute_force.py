"""Jobs over labelled transactions against a brute-force pandas reading of card_txns."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.operators import split as split_op
from kestrel.plans import data_jobs, training_jobs

FEATURES = spec.FEATURES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def txns(spark, folder):
    return spark.read.parquet(f"{folder}/card_txns.parquet").toPandas()


def valid(df):
    ok = np.isfinite(df[FEATURES].astype(float)).all(axis=1) & (df["Amount"] >= 0) & df["Class"].isin([0, 1])
    return df[ok].drop_duplicates("txn_id")


def latest_logistic(spark, folder):
    runs = spark.read.parquet(f"{folder}/model_runs.parquet").toPandas()
    terms = spark.read.parquet(f"{folder}/model_terms.parquet").toPandas().drop_duplicates(["run_id", "term"])
    runs = runs[(runs["candidate"] == "logistic_regression") & runs["run_id"].isin(terms["run_id"])]
    run = runs.sort_values(["started_at", "run_id"], ascending=False).iloc[0]
    return run, terms[terms["run_id"] == run["run_id"]].set_index("term")


def probabilities(df, t):
    z = t.loc["intercept", "weight"] + sum(t.loc[f, "weight"] * (df[f] - t.loc[f, "center"]) / t.loc[f, "scale"] for f in FEATURES)
    return 1.0 / (1.0 + np.exp(-z))


def test_split_sizes_and_assignment(spark, folder, txns):
    v = valid(txns)
    plan = split_op.split_plan(len(v), int((v["Class"] == 1).sum()))
    sizes = {r["split"]: (r["rows"], r["positives"]) for r in training_jobs.split_sizes(spark, folder).collect()}
    assert sizes == plan
    got = training_jobs.stratified_split(spark, folder).toPandas()
    assert len(got) == len(v) and got["txn_id"].is_unique
    counts = got.groupby("split").agg(rows=("txn_id", "size"), positives=("Class", "sum"))
    assert {s: (int(r.rows), int(r.positives)) for s, r in counts.iterrows()} == {s: plan[s] for s in plan if plan[s][0]}


def test_transaction_replay_round_trips(spark, folder, txns):
    got = data_jobs.transaction_replay(spark, folder).toPandas().sort_values("seq")
    assert list(got["seq"]) == list(range(1, len(txns) + 1))
    assert list(got["txn_id"]) == sorted(txns["txn_id"])
    first = {r["txn_id"]: r for r in spark.read.parquet(f"{folder}/card_txns.parquet").collect()}
    for r in got.itertuples():
        obj = json.loads(r.value)
        assert list(obj) == FEATURES
        for f in FEATURES:
            a, b = obj[f], first[r.txn_id][f]
            assert (a is None and b is None) or (
                a is not None and b is not None and (a == b or (math.isnan(a) and math.isnan(b)))
            ), (r.txn_id, f, a, b)
    limited = data_jobs.transaction_replay(spark, folder, limit=7).toPandas()
    assert sorted(limited["seq"]) == list(range(1, 8))


def test_fingerprint_is_order_free_and_sensitive(spark, folder):
    df = spark.read.parquet(f"{folder}/card_txns.parquet")
    from kestrel.operators.fingerprint import snapshot_fingerprints

    base = {r["snapshot"]: r["fingerprint"] for r in snapshot_fingerprints(df).collect()}
    shuffled = {r["snapshot"]: r["fingerprint"] for r in snapshot_fingerprints(df.repartition(5).orderBy(F.rand(3))).collect()}
    assert base == shuffled
    one = df.limit(1)
    doubled = {r["snapshot"]: r["fingerprint"] for r in snapshot_fingerprints(df.unionByName(one)).collect()}
    snap = one.first()["snapshot"]
    assert doubled[snap] != base[snap]
    assert all(doubled[s] == base[s] for s in base if s != snap)


def test_champion_promotion_matches_recursion(spark, folder):
    winners = training_jobs.select_candidate(spark, folder).toPandas()
    runs = spark.read.parquet(f"{folder}/model_runs.parquet").toPandas().set_index("run_id")
    winners["ended_at"] = [runs.loc[r, "ended_at"] for r in winners["winner_run_id"]]
    winners = winners.sort_values(["ended_at", "job_id"]).reset_index(drop=True)
    champion, champ_version, want = -1.0, None, []
    for i, w in winners.iterrows():
        pr = w["val_pr_auc"]
        promoted = bool(w["eligible"]) and pr is not None and not math.isnan(pr) and pr >= champion
        if promoted:
            champion, champ_version = pr, i + 1
        want.append((i + 1, w["job_id"], w["winner_run_id"], promoted, champ_version))
    got = [(r["version"], r["job_id"], r["run_id"], r["promoted"], r["champion_version"])
           for r in training_jobs.champion_promotion(spark, folder).orderBy("version").collect()]
    assert got == want


def test_row_quarantine_and_summary(spark, folder, txns):
    q = {r["txn_id"]: (r["reason"], r["column"]) for r in data_jobs.row_quarantine(spark, folder).collect()}
    want = {}
    for r in txns.drop_duplicates("txn_id").itertuples():
        row = r._asdict()
        cols = FEATURES + ["Class"]
        nulls = [c for c in cols if row[c] is None or (isinstance(row[c], float) and math.isnan(row[c])) or pd.isna(row[c])]
        infs = [c for c in FEATURES if row[c] is not None and not pd.isna(row[c]) and math.isinf(row[c])]
        if nulls:
            want[r.txn_id] = ("null", nulls[0])
        elif infs:
            want[r.txn_id] = ("non_finite", infs[0])
        elif row["Amount"] < 0:
            want[r.txn_id] = ("negative_amount", "Amount")
        elif row["Class"] not in (0, 1):
            want[r.txn_id] = ("bad_label", "Class")
    assert q == want
