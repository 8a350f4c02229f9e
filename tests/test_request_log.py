"""The request-log and topic jobs against a brute-force Python reading of the same rows
(Python's json module and float(), one row at a time)."""

import json
import math

import pandas as pd
import pytest

from kestrel import spec
from kestrel.plans import data_jobs, monitoring_jobs

FEATURES = spec.FEATURES


def to_float(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def request_rule(payload):
    try:
        obj = json.loads(payload)
    except (TypeError, ValueError):
        return "malformed", [], None
    if not isinstance(obj, dict):
        return "malformed", [], None
    missing = [f for f in FEATURES if f not in obj]
    if missing:
        return "missing", missing, None
    values = {}
    for f in FEATURES:
        x = to_float(obj[f])
        if x is None:
            return "non_numeric", [f], None
        if not math.isfinite(x):
            return "non_finite", [f], None
        values[f] = x
    if values["Amount"] < 0:
        return "negative_amount", ["Amount"], None
    return None, [], values


def topic_rule(value):
    if value is None or len(value) == 0:
        return "null_value"
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    if any(f not in obj for f in FEATURES):
        return "missing_key"
    if any(isinstance(obj[f], bool) or not isinstance(obj[f], (int, float)) for f in FEATURES):
        return "not_number"
    if any(not math.isfinite(float(obj[f])) for f in FEATURES):
        return "non_finite"
    return "valid"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_validate_records_matches_python(spark, folder):
    log = spark.read.parquet(f"{folder}/api_requests.parquet").toPandas()
    log = log[log["endpoint"] == "/predict"].drop_duplicates("request_id")
    want = {r.request_id: request_rule(r.payload)[:2] for r in log.itertuples()}
    got = {r["request_id"]: (r["reason"], list(r["columns"])) for r in monitoring_jobs.validate_records(spark, folder).collect()}
    assert got == want


def test_topic_outcomes_match_python(spark, folder):
    msgs = spark.read.parquet(f"{folder}/txn_messages.parquet").toPandas()
    msgs = msgs.drop_duplicates(["topic", "partition", "offset"])
    msgs["hour"] = pd.to_datetime(msgs["msg_ts"]).dt.tz_localize(None).dt.floor("h")
    msgs["outcome"] = [topic_rule(v) for v in msgs["value"]]
    want = msgs.groupby(["hour", "outcome"]).size().to_dict()
    got = {(pd.Timestamp(r["hour"]), r["outcome"]): r["messages"] for r in data_jobs.reject_reason_counts(spark, folder).collect()}
    assert got == want


def test_request_replay_matches_python(spark, folder):
    log = spark.read.parquet(f"{folder}/api_requests.parquet").toPandas()
    log = log[log["endpoint"] == "/predict"].drop_duplicates("request_id")
    runs = spark.read.parquet(f"{folder}/model_runs.parquet").toPandas().set_index("run_id")
    terms = spark.read.parquet(f"{folder}/model_terms.parquet").toPandas().drop_duplicates(["run_id", "term"])
    by_run = {rid: g.set_index("term") for rid, g in terms.groupby("run_id")}
    want = {}
    for r in log.itertuples():
        served = r.served_run_id
        if served is None or served not in by_run:
            want[r.request_id] = ("model_missing", None, None)
            continue
        reason, _, values = request_rule(r.payload)
        if reason is not None:
            want[r.request_id] = ("validation_error", reason, None)
        elif r.fault is not None:
            want[r.request_id] = ("error", r.fault, None)
        else:
            t = by_run[served]
            z = t.loc["intercept", "weight"] + sum(
                t.loc[f, "weight"] * (values[f] - t.loc[f, "center"]) / t.loc[f, "scale"] for f in FEATURES
            )
            # A null term (here NaN) makes the score null, as in SQL arithmetic.
            p = None if math.isnan(z) else 1.0 / (1.0 + math.exp(-z))
            want[r.request_id] = ("success", None, p)
    got = {}
    for r in monitoring_jobs.api_request_scoring(spark, folder).collect():
        got[r["request_id"]] = (r["status"], r["reason"], r["fraud_probability"])
        if r["status"] == "success" and r["fraud_probability"] is not None:
            assert r["predicted_class"] == int(r["fraud_probability"] >= runs.loc[r["model_version"], "threshold"])
            assert r["model_type"] == runs.loc[r["model_version"], "candidate"]
    assert set(got) == set(want)
    for k, (status, reason, p) in want.items():
        assert got[k][:2] == (status, reason), k
        if p is None:
            assert got[k][2] is None
        else:
            assert got[k][2] == pytest.approx(p, rel=1e-12, abs=1e-15)
