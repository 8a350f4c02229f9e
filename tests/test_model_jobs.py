"""Jobs over stored and new models, against plain pandas readings of the same tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.operators import bundle, candidates
from kestrel.plans import data_jobs, stream_jobs, training_jobs

FEATURES = list(spec.FEATURES)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def tables(folder):
    return {name: pd.read_parquet(f"{folder}/{name}.parquet") for name in ("card_txns", "model_runs", "model_terms", "drift_baselines")}


def usable(tables):
    """Stored logistic runs that can score."""
    terms = tables["model_terms"].drop_duplicates(["run_id", "term"])
    whole = {k for k, g in terms.groupby("run_id") if "intercept" in set(g.term) and len(g[g.term.isin(FEATURES)].dropna()) == 30}
    runs = tables["model_runs"]
    return runs[(runs.candidate == "logistic_regression") & runs.threshold.notna() & runs.run_id.isin(whole)]


def champion(runs):
    passing = runs[(runs.val_recall >= 0.8) & (runs.val_precision >= 0.2)]
    return passing.sort_values(["val_pr_auc", "ended_at"], na_position="first").iloc[-1]


def score(tables, run_id, rows):
    terms = tables["model_terms"].drop_duplicates(["run_id", "term"])
    terms = terms[terms.run_id == run_id].set_index("term")
    z = terms.weight["intercept"] + sum(terms.weight[f] * (rows[f].astype(float) - terms.center[f]) / terms.scale[f] for f in FEATURES)
    return 1 / (1 + np.exp(-z))


def finite(rows):
    return np.isfinite(rows[FEATURES].astype(float)).all(axis=1)


def without_labels(spark, folder, scratch, change):
    """The same tables in a new folder, card_txns changed."""
    for name in ("model_runs", "model_terms", "drift_baselines"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    change(spark.read.parquet(f"{folder}/card_txns.parquet")).write.parquet(f"{scratch}/card_txns.parquet")
    return scratch


def test_uploads_become_a_snapshot_that_can_be_trained_on(spark, folder, scratch):
    got = data_jobs.upload_to_snapshot(spark, folder, out=f"{scratch}/a").toPandas()
    lines = spark.read.parquet(f"{folder}/upload_lines.parquet")
    bad = spark.read.parquet(f"{scratch}/a/quarantined").toPandas()
    places = [*zip(got.file_name, got.line_no), *zip(bad.file_name, bad.line_no)]
    assert sorted(places) == sorted((r.file_name, r.line_no) for r in lines.filter("line_no > 1").collect())
    assert got.txn_id.is_unique and len(got) and len(bad) and bad.reason.notna().all()
    assert finite(got).all() and got.Class.isin([0, 1]).all() and (got.Amount >= 0).all()

    # The same lines in another order, with one repeated content, have the same ids.
    lines.orderBy(F.rand(1)).repartition(7).write.parquet(f"{scratch}/shuffled/upload_lines.parquet")
    again = data_jobs.upload_to_snapshot(spark, f"{scratch}/shuffled", out=f"{scratch}/b").toPandas()
    assert set(zip(again.file_name, again.line_no, again.txn_id)) == set(zip(got.file_name, got.line_no, got.txn_id))
    assert spark.read.parquet(f"{scratch}/a/fingerprint").first() == spark.read.parquet(f"{scratch}/b/fingerprint").first()
    trained = training_jobs.retrain_champion(spark, folder, "uploads", out=f"{scratch}/c", num_trees=3, max_depth=3, uploads=f"{scratch}/a")
    assert sum(r.rows for r in trained.filter("selected").collect()) < len(got)


def test_replay_measures_the_live_path(spark, folder, scratch, tables):
    run, rows = usable(tables).sort_values("started_at").iloc[-1], tables["card_txns"]
    good, hit = finite(rows), score(tables, run.run_id, rows) >= run.threshold
    want = {}
    for name, part in rows.groupby("snapshot"):
        once = part[good[part.index]].drop_duplicates("txn_id")
        cells = [int(((once.Class == label) & (hit[once.index] == flag)).sum()) for label, flag in ((0, False), (0, True), (1, False), (1, True))]
        want[name] = (len(part), int(good[part.index].sum()), int((~good[part.index]).sum()), *cells)
    for _ in range(2):  # a second start changes nothing
        got = stream_jobs.replay_evaluation(spark, folder, out=scratch)
        assert {r.snapshot: tuple(r)[1:8] for r in got.collect()} == want


def quick():
    return [candidates.logistic_regression(), candidates.random_forest(3, 3), candidates.classifier("one_tree", DecisionTreeClassifier(maxDepth=3))]


def test_candidate_search_takes_any_classifier(spark, folder, scratch):
    got = training_jobs.candidate_search(spark, folder, quick(), out=scratch).collect()
    assert [(r.candidate, r.candidate_order) for r in got] == [("logistic_regression", 1), ("random_forest", 2), ("one_tree", 3)]
    ranked = sorted(got, key=lambda r: (not r.passes, -r.pr_auc, -r.f1, -r.recall, r.candidate_order))
    assert [r.rank for r in ranked] == [1, 2, 3]
    assert all(r.selected == (r.rank == 1) == (r.test_recall is not None) for r in got)
    assert spark.read.parquet(f"{scratch}/runs").count() == 3
    held = spark.read.parquet(f"{scratch}/splits").filter("split = 'test'")
    version = next(d for d in os.listdir(f"{scratch}/bundles")).removeprefix("version=")
    loaded = bundle.load_bundle(spark, scratch, version).score(held).join(held.select("txn_id", spec.LABEL), "txn_id").toPandas()
    recall = loaded.predicted_class[loaded.Class == 1].mean()
    assert recall == pytest.approx(ranked[0].test_recall)


def test_retraining_goes_on_in_one_registry(spark, folder, scratch):
    first = training_jobs.scheduled_retraining(spark, folder, [0.0, 1_296_000.0], scratch, quick()).collect()
    assert (first[0].rows, first[0].version, first[0].promoted, first[0].champion_version) == (0, None, False, None)
    assert first[1].version == 1 and first[1].promoted == first[1].eligible
    later = training_jobs.scheduled_retraining(spark, folder, [None], scratch, quick()).first()
    assert later.version == 2 and later.rows > first[1].rows
    rejected = spark.read.parquet(f"{scratch}/quarantined")
    assert rejected.count() and rejected.filter("reason is null").isEmpty()
    scores = [r.val_pr_auc for r in (first[1], later) if r.promoted]
    assert scores == sorted(scores)
    versions = bundle.registered(spark, scratch).filter("promoted").orderBy("version").collect()
    assert later.champion_version == (versions[-1].version if versions else None)
    if versions:
        assert bundle.load_bundle(spark, scratch).metadata["version"] == versions[-1].run_id
    assert len(os.listdir(f"{scratch}/bundles")) == 2 and len([d for d in os.listdir(f"{scratch}/splits") if d.startswith("job=")]) == 2
