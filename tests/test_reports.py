"""The dashboard, the console view, the feature log and the forest, against plain readings."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.plans import monitoring_jobs, training_jobs
from kestrel.streaming import scorer


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def log(spark, folder):
    return monitoring_jobs.scored_requests(spark, folder).toPandas()


def test_dashboard_panels(spark, folder, log):
    got = monitoring_jobs.traffic_dashboard(spark, folder).toPandas()
    assert set(got.panel) == {"request_rate", "latency_p95", "predictions_by_class", "error_rate", "model_loaded", "drift_score", "drift_flag"}
    panel = {name: part for name, part in got.groupby("panel")}
    # Each request stands in four windows of a minute, each failure in twenty of five.
    assert panel["request_rate"].value.sum() * 60 == pytest.approx(4 * len(log))
    assert panel["error_rate"].value.sum() * 300 == pytest.approx(20 * (log.status != "success").sum())
    ok = log[log.status == "success"]
    assert dict(zip(panel["predictions_by_class"].series, panel["predictions_by_class"].value)) == ok.predicted_class.astype(int).astype(str).value_counts().to_dict()
    assert panel["model_loaded"].value.tolist() == [pytest.approx((log.status != "model_missing").mean())]
    flags = panel["drift_flag"].set_index("series").value
    scores = panel["drift_score"].set_index("series").value
    assert flags.to_dict() == (scores >= 3).astype(float).to_dict()


def test_feature_log(spark, folder, log):
    got = monitoring_jobs.request_features(spark, folder).toPandas().set_index("request_id").sort_index()
    ok = log[log.status == "success"].set_index("request_id").sort_index()
    pd.testing.assert_frame_equal(got[list(spec.FEATURES)], ok[list(spec.FEATURES)])
    assert got.notna()[list(spec.FEATURES)].all().all()


def test_console_view(spark):
    # One made-up prediction.
    row = [(12.75, 9.876, 0.12345678, 1, "a-run-with-a-long-name", dt.datetime(2026, 3, 1, 12, 5, 6))]
    rows = spark.createDataFrame(row, "Time double, Amount double, fraud_probability double, predicted_class int, model_version string, processed_at timestamp")
    shown = scorer.display_columns(rows).first()
    assert tuple(shown) == (12, 9.88, 0.123457, 1, "a-run-with-a-lon", "2026-03-01 12:05:06")


def test_forest_ranks_held_out_fraud_first(spark, data_root):
    got = training_jobs.fit_forest(spark, f"{data_root}/sf0.01", num_trees=10, max_depth=5)
    assert got.columns == ["txn_id", spec.LABEL, "split", "fraud_probability"]
    means = {r[spec.LABEL]: r.p for r in got.groupBy(spec.LABEL).agg(F.avg("fraud_probability").alias("p")).collect()}
    assert set(means) == {0, 1} and means[1] > 2 * means[0]
    sizes = {r.split: r.rows for r in training_jobs.split_sizes(spark, f"{data_root}/sf0.01").collect()}
    assert {r.split: r["count"] for r in got.groupBy("split").count().collect()} == {k: sizes[k] for k in ("validation", "test")}
