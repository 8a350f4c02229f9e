"""Request drift, daily drift, windows and traffic against a brute-force Python reading."""

import datetime as dt
import math

import pandas as pd
import pytest
from test_request_log import request_rule

from kestrel import spec
from kestrel.plans import monitoring_jobs

FEATURES = spec.FEATURES
EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def successes(spark, folder):
    log = spark.read.parquet(f"{folder}/api_requests.parquet").toPandas()
    log = log[log["endpoint"] == "/predict"].drop_duplicates("request_id")
    terms = spark.read.parquet(f"{folder}/model_terms.parquet").toPandas()
    served = set(terms["run_id"])
    out = []
    for r in log.itertuples():
        if r.served_run_id is None or r.served_run_id not in served:
            continue
        reason, _, values = request_rule(r.payload)
        if reason is None and r.fault is None:
            out.append({"request_id": r.request_id, "received_at": pd.Timestamp(r.received_at).tz_localize(None),
                        "served_run_id": r.served_run_id, **values})
    return pd.DataFrame(out)


def baselines(spark, folder):
    runs = spark.read.parquet(f"{folder}/model_runs.parquet").toPandas()[["run_id", "job_id"]]
    base = spark.read.parquet(f"{folder}/drift_baselines.parquet").toPandas().drop_duplicates(["job_id", "feature"])
    base = base[base["feature"].isin(FEATURES)]
    return runs.merge(base, on="job_id").rename(columns={"run_id": "served_run_id"})


def score(cur, mean, std):
    if std is None or (isinstance(std, float) and math.isnan(std)):
        return None
    return abs(cur - mean) / max(std, 1e-9)


def test_request_drift_monitor_matches_python(spark, folder):
    ok = successes(spark, folder)
    base = baselines(spark, folder)
    want = {}
    for run, g in ok.groupby("served_run_id"):
        g = g.sort_values(["received_at", "request_id"])
        b = base[base["served_run_id"] == run]
        for k in range(100, len(g) + 1, 100):
            win = g.iloc[max(0, k - 500) : k]
            for r in b.itertuples():
                cur = win[r.feature].mean()
                s = score(cur, r.mean, r.std)
                want[(run, k, r.feature)] = (min(k, 500), cur, s, bool(s is not None and s >= 3))
    got = {
        (r["served_run_id"], r["checkpoint"], r["feature"]): (r["window_rows"], r["current_mean"], r["mean_shift_std_units"], r["drift_flag"])
        for r in monitoring_jobs.request_drift_monitor(spark, folder).collect()
    }
    assert set(got) == set(want) and want
    for key, (n, cur, s, flag) in want.items():
        g = got[key]
        assert g[0] == n and g[1] == pytest.approx(cur, rel=1e-12) and g[3] == flag
        assert (g[2] is None) == (s is None) and (s is None or g[2] == pytest.approx(s, rel=1e-9))


def test_drift_snapshot_matches_python(spark, folder):
    ok = successes(spark, folder)
    monitor = {
        (r["served_run_id"], r["checkpoint"], r["feature"]): r["mean_shift_std_units"]
        for r in monitoring_jobs.request_drift_monitor(spark, folder).collect()
    }
    features = baselines(spark, folder).groupby("served_run_id")["feature"].apply(set).to_dict()
    got = {}
    for r in monitoring_jobs.drift_snapshot(spark, folder).collect():
        got[(r["served_run_id"], r["feature"])] = (r["total_observations"], r["window_size"], r["last_checkpoint"], r["mean_shift_std_units"])
    want = {}
    for run, n in ok.groupby("served_run_id").size().items():
        last = (n // 100) * 100 if n >= 100 else None
        feats = features.get(run, set())
        if last is None or not feats:
            want[(run, None)] = (n, min(n, 500), None, None)
        else:
            for f in feats:
                want[(run, f)] = (n, min(n, 500), last, monitor[(run, last, f)])
    assert got == want


def test_drift_by_day_matches_python(spark, folder):
    ok = successes(spark, folder)
    ok["day"] = ok["received_at"].dt.date
    base = baselines(spark, folder)
    want = {}
    for (run, day), g in ok.groupby(["served_run_id", "day"]):
        for r in base[base["served_run_id"] == run].itertuples():
            want[(run, day, r.feature)] = (len(g), g[r.feature].mean())
    got = {(r["served_run_id"], r["day"], r["feature"]): (r["requests"], r["current_mean"]) for r in monitoring_jobs.drift_by_day(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (n, m) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(m, rel=1e-12)


def windows(ts, range_s, slide=15):
    secs = (ts - EPOCH).total_seconds()
    last = math.floor(secs / slide) * slide
    start = last
    while start > secs - range_s:
        yield EPOCH + dt.timedelta(seconds=start)
        start -= slide


def test_rates_and_latency_match_python(spark, folder):
    log = monitoring_jobs.api_request_scoring(spark, folder).toPandas()
    log["received_at"] = pd.to_datetime(log["received_at"]).dt.tz_localize(None)
    want_rate = {}
    for r in log.itertuples():
        for w in windows(r.received_at.to_pydatetime(), 60):
            k = (w, "/predict", r.status)
            want_rate[k] = want_rate.get(k, 0) + 1
    got_rate = {
        (pd.Timestamp(r["window_start"]).to_pydatetime(), r["endpoint"], r["status"]): r["requests"]
        for r in monitoring_jobs.request_rate(spark, folder).collect()
    }
    assert got_rate == want_rate
    lat = log[(log["status"] == "success") & log["latency_seconds"].notna()]
    per_window = {}
    for r in lat.itertuples():
        for w in windows(r.received_at.to_pydatetime(), 300):
            per_window.setdefault(w, []).append(r.latency_seconds)
    bounds = spec.LATENCY_BOUNDS
    got = {pd.Timestamp(r["window_start"]).to_pydatetime(): (r["latency_seconds"], r["n"]) for r in monitoring_jobs.latency_p95(spark, folder).collect()}
    assert set(got) == set(per_window)
    for w, vals in per_window.items():
        n = len(vals)
        rank = 0.95 * n
        cum = [sum(1 for v in vals if v <= b) for b in bounds] + [n]
        j = next(i for i, c in enumerate(cum) if c >= rank)
        if j == len(bounds):
            expect = bounds[-1]
        else:
            lower = bounds[j - 1] if j > 0 else 0.0
            below = cum[j - 1] if j > 0 else 0
            expect = lower + (bounds[j] - lower) * (rank - below) / (cum[j] - below)
        assert got[w][1] == n and got[w][0] == pytest.approx(expect, rel=1e-12), w


def test_version_traffic_matches_python(spark, folder):
    log = monitoring_jobs.api_request_scoring(spark, folder).toPandas()
    raw = spark.read.parquet(f"{folder}/api_requests.parquet").toPandas().drop_duplicates("request_id").set_index("request_id")
    log["served"] = [raw.loc[i, "served_run_id"] for i in log["request_id"]]
    log["day"] = pd.to_datetime(log["received_at"]).dt.tz_localize(None).dt.date
    want = {}
    for (day, served), g in log.groupby(["day", log["served"].fillna("<none>")], dropna=False):
        ok = g["status"] == "success"
        alerts = int((ok & (g["predicted_class"] == 1)).sum())
        want[(day, None if served == "<none>" else served)] = (len(g), int(ok.sum()), int((~ok).sum()), alerts)
    got = {(r["day"], r["served_run_id"]): (r["requests"], r["successes"], r["failures"], r["alerts"]) for r in monitoring_jobs.version_traffic(spark, folder).collect()}
    assert got == want


def test_counters_and_histograms_match_python(spark, folder):
    log = monitoring_jobs.api_request_scoring(spark, folder).toPandas()
    ok = log[log["status"] == "success"]
    types = {"model_missing": "model_missing", "validation_error": "validation_error", "error": "internal_error"}
    want_errors = log[log["status"] != "success"]["status"].map(types).value_counts().to_dict()
    got_errors = {r["type"]: r["errors"] for r in monitoring_jobs.error_counts(spark, folder).collect()}
    assert got_errors == want_errors
    # A success without a score is no alert.
    want_classes = (ok["fraud_probability"] >= ok["threshold"]).astype(int).astype(str).value_counts().to_dict()
    got_classes = {r["predicted_class"]: r["predictions"] for r in monitoring_jobs.predictions_by_class(spark, folder).collect()}
    assert got_classes == want_classes
    for job, column, bounds in (
        (monitoring_jobs.probability_histogram, "fraud_probability", spec.PROBABILITY_BOUNDS),
        (monitoring_jobs.latency_histogram, "latency_seconds", spec.LATENCY_BOUNDS),
    ):
        vals = ok[column].dropna()
        got = {r["upper_bound"]: r for r in job(spark, folder).collect()}
        assert set(got) == set(bounds) | {float("inf")}
        for b, r in got.items():
            assert r["cumulative_count"] == int((vals <= b).sum())
            assert r["total_count"] == len(vals) and r["total_sum"] == pytest.approx(vals.sum(), rel=1e-12)


def test_daily_latency_quantiles_within_a_rank(spark, folder):
    log = monitoring_jobs.api_request_scoring(spark, folder).toPandas()
    ok = log[(log["status"] == "success") & log["latency_seconds"].notna()].copy()
    ok["day"] = pd.to_datetime(ok["received_at"]).dt.tz_localize(None).dt.date
    rows = monitoring_jobs.approx_latency_quantiles(spark, folder).collect()
    assert {(r["day"], r["q"]) for r in rows} == {(d, q) for d in ok["day"].unique() for q in (0.5, 0.95, 0.99)}
    for r in rows:
        vals = sorted(ok[ok["day"] == r["day"]]["latency_seconds"])
        n = len(vals)
        assert r["n"] == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["latency_seconds"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= max(1.0, 0.01 * n)
