"""The retraining job's outputs and the model bundle round trip."""

import datetime as dt
import os

from pyspark.sql import functions as F

from kestrel.operators import bundle
from kestrel.plans import training_jobs


def test_retrain_writes_every_output(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    # A small forest keeps the test quick; the job's defaults are 200 trees of depth 12.
    out = training_jobs.retrain_champion(
        spark, folder, out=scratch, num_trees=5, max_depth=4, now=dt.datetime(2026, 4, 1, 12, 0, 0)
    )
    rows = out.collect()
    assert {(r["candidate"], r["split"]) for r in rows} == {
        (c, s) for c in ("logistic_regression", "random_forest") for s in ("validation", "test")
    }
    assert sum(r["selected"] for r in rows) == 2
    assert len({r["threshold"] for r in rows if r["candidate"] == "logistic_regression"}) == 1
    bad = spark.read.parquet(f"{scratch}/quarantined")
    known = training_jobs.validation.row_quarantine(spark.read.parquet(f"{folder}/card_txns.parquet")).filter("snapshot like 'backfill/%'")
    assert bad.count() == known.count()
    for sub in ("splits", "runs", "bundles", "registry", "baselines", "report"):
        assert os.path.isdir(os.path.join(scratch, sub)), sub
    splits = spark.read.parquet(f"{scratch}/splits")
    assert set(r["split"] for r in splits.select("split").distinct().collect()) == {"train", "validation", "test"}
    assert splits.count() == splits.select("txn_id").distinct().count()
    report = spark.read.parquet(f"{scratch}/report").first()
    assert report["job_id"] == "retrain-20260401T120000000000"
    base = spark.read.parquet(f"{scratch}/baselines").filter(F.col("job_id") == report["job_id"])
    assert base.count() == 6
    reg = spark.read.parquet(f"{scratch}/registry").first()
    assert reg["run_id"] == report["winner_run_id"] and reg["version"] == 11
    loaded = bundle.load_bundle(spark, scratch, report["winner_run_id"])
    assert loaded.metadata["fingerprint"] == report["fingerprint"]

    training_jobs.retrain_champion(spark, folder, out=scratch, num_trees=5, max_depth=4, now=dt.datetime(2026, 4, 2, 12, 0, 0))
    versions = bundle.registered(spark, scratch).orderBy("version").collect()
    assert [v["version"] for v in versions] == [11, 12]
    promoted = [v["run_id"] for v in versions if v["promoted"]]
    if promoted:
        assert bundle.load_bundle(spark, scratch).metadata["version"] == promoted[-1]


def test_jobs_write_their_outputs(spark, data_root, scratch):
    from kestrel.plans import data_jobs, monitoring_jobs

    folder = f"{data_root}/sf0.01"
    q = data_jobs.row_quarantine(spark, folder, out=f"{scratch}/q")
    kept = spark.read.parquet(f"{scratch}/q/trainable").count()
    rejected = spark.read.parquet(f"{scratch}/q/quarantined")
    assert rejected.count() == q.count() and "reason" in rejected.columns
    assert kept + q.count() == spark.read.parquet(f"{folder}/card_txns.parquet").select("txn_id").distinct().count()
    data_jobs.baseline_stats(spark, folder, job_id="job-a", store=f"{scratch}/baselines")
    assert spark.read.parquet(f"{scratch}/baselines").filter("job_id = 'job-a'").count() == 6
    parts = training_jobs.stratified_split(spark, folder, out=f"{scratch}/splits")
    assert parts.count() == spark.read.parquet(f"{scratch}/splits").count()
    log = monitoring_jobs.api_request_scoring(spark, folder, out=f"{scratch}/log")
    assert spark.read.parquet(f"{scratch}/log").count() == log.count()
    data_jobs.transaction_replay(spark, folder, limit=10, target=f"{scratch}/topic")
    assert spark.read.parquet(f"{scratch}/topic").count() == 10


def test_file_digests_are_plain_sha256(spark, scratch):
    import hashlib

    from kestrel.operators.fingerprint import file_digests

    # Made-up file contents for the test.
    contents = {"a.csv": b"Time,V1\n1,2\n", "b.csv": b"x" * 5000}
    for name, data in contents.items():
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(data)
    got = {os.path.basename(r["path"]): r["sha256"] for r in file_digests(spark, scratch).collect()}
    assert got == {name: hashlib.sha256(data).hexdigest() for name, data in contents.items()}
