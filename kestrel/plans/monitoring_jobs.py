"""Named jobs over the scoring service's request log: replay, counters, rates,
latency, per-model traffic and request drift.

All of them start from one replay of the log (``scored_requests``): each
prediction request once, with its status and, for successes, the score of the
model that served it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.functions.columns import utc_day
from kestrel.operators import daily_summaries, drift, monitoring
from kestrel.session import work_dir
from kestrel.sources.payloads import request_check
from kestrel.sources.tables import Tables


def scored_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return monitoring.score_requests(t.api_requests, t.model_runs, t.model_terms)


def api_request_scoring(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every prediction request with a status, and a score or a rejection reason; with `out`,
    the request log table (no raw features) is also written there."""
    log = monitoring.request_log(scored_requests(spark, folder))
    if out is not None:
        log.write.mode("errorifexists").parquet(out)
    return log


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.outcome_counts(scored_requests(spark, folder))


def error_counts(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.error_counts(scored_requests(spark, folder))


def request_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Every counter of the service in one table, from one scan of the log."""
    return monitoring.request_counters(scored_requests(spark, folder))


def service_report(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The weekly report per served model, from daily summaries of the request log.

    The folder's log is one load of the summaries in `store` (a new folder by default): a
    request that an earlier load had counts once, and only days with new requests change.
    The report reads the summaries alone.
    """
    store = store or work_dir(spark, "service-summaries")
    daily_summaries.add_load(scored_requests(spark, folder), store)
    return daily_summaries.weekly_report(daily_summaries.summaries(spark, store))


def predictions_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.predictions_by_class(scored_requests(spark, folder))


def probability_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.probability_histogram(scored_requests(spark, folder))


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.latency_histogram(scored_requests(spark, folder))


def request_rate(spark: SparkSession, folder: str, range_seconds: int = 60) -> DataFrame:
    return monitoring.request_rate(scored_requests(spark, folder), range_seconds)


def error_rate(spark: SparkSession, folder: str, range_seconds: int = 300) -> DataFrame:
    return monitoring.error_rate(scored_requests(spark, folder), range_seconds)


def latency_p95(spark: SparkSession, folder: str, range_seconds: int = 300, q: float = 0.95) -> DataFrame:
    return monitoring.latency_quantile(scored_requests(spark, folder), range_seconds, q)


def version_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.version_traffic(scored_requests(spark, folder))


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.approx_latency_quantiles(scored_requests(spark, folder))


def request_features(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.request_features(scored_requests(spark, folder))


def _served_baselines(t: Tables) -> DataFrame:
    """(served_run_id, feature, reference_mean, reference_std) for runs whose job has a baseline."""
    base = drift.job_baseline(t.drift_baselines)
    runs = t.model_runs.select(F.col("run_id").alias("served_run_id"), "job_id")
    return runs.join(base, "job_id").drop("job_id")


def _watched(t: Tables) -> list[str]:
    # Without any baseline there is nothing to compare; one feature keeps the plan's shape.
    return drift.watched_features(t.drift_baselines) or spec.FEATURES[:1]


def _monitor(t: Tables, ok: DataFrame, window: int, interval: int) -> DataFrame:
    ok = ok.withColumn("_ts", F.unix_micros("received_at"))
    means = drift.rolling_means(ok, ["served_run_id"], "_ts", ["request_id"], _watched(t), window, interval)
    joined = means.join(_served_baselines(t), ["served_run_id", "feature"])
    return drift.scored_drift(joined).select(
        "served_run_id",
        "checkpoint",
        "feature",
        "window_rows",
        "reference_mean",
        "current_mean",
        "mean_shift_std_units",
        "drift_flag",
    )


def _successful(t: Tables, scored: DataFrame | None = None) -> DataFrame:
    scored = scored if scored is not None else monitoring.score_requests(t.api_requests, t.model_runs, t.model_terms)
    return monitoring.successes(scored).select("served_run_id", "received_at", "request_id", *_watched(t))


def request_drift_monitor(
    spark: SparkSession,
    folder: str,
    window: int = spec.DRIFT_WINDOW,
    interval: int = spec.DRIFT_INTERVAL,
) -> DataFrame:
    """Rolling drift of successful requests per served model, every `interval` requests."""
    t = Tables(spark, folder)
    return _monitor(t, _successful(t), window, interval)


def drift_snapshot(
    spark: SparkSession,
    folder: str,
    window: int = spec.DRIFT_WINDOW,
    interval: int = spec.DRIFT_INTERVAL,
    scored: DataFrame | None = None,
) -> DataFrame:
    """The monitor's state at the end of the log: current counts, last computed scores."""
    t = Tables(spark, folder)
    # Counts and the rolling monitor both read the successful requests: parse the log once.
    ok = _successful(t, scored).checkpoint(eager=True)
    counts = ok.groupBy("served_run_id").agg(F.count("*").alias("total_observations"))
    counts = counts.select(
        "served_run_id",
        "total_observations",
        F.least(F.col("total_observations"), F.lit(window)).cast("int").alias("window_size"),
        F.lit(window).cast("int").alias("window_capacity"),
        F.when(
            F.col("total_observations") >= interval,
            (F.floor(F.col("total_observations") / interval) * interval).cast("long"),
        ).alias("last_checkpoint"),
    )
    monitor = _monitor(t, ok, window, interval).select(
        "served_run_id", F.col("checkpoint").alias("last_checkpoint"), "feature", "mean_shift_std_units", "drift_flag"
    )
    scored_state = counts.join(monitor, ["served_run_id", "last_checkpoint"], "left")
    return scored_state.select(
        "served_run_id",
        "total_observations",
        "window_size",
        "window_capacity",
        F.when(F.col("feature").isNotNull(), F.col("last_checkpoint")).alias("last_checkpoint"),
        "feature",
        "mean_shift_std_units",
        "drift_flag",
    )


def drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily drift of successful requests against the baseline of the model that served them."""
    t = Tables(spark, folder)
    ok = monitoring.successes(monitoring.score_requests(t.api_requests, t.model_runs, t.model_terms))
    ok = ok.withColumn("day", utc_day(F.col("received_at")))
    means = drift.feature_means(ok, ["served_run_id", "day"]).withColumnRenamed("_n", "requests")
    joined = means.join(_served_baselines(t), ["served_run_id", "feature"])
    return drift.scored_drift(joined).select(
        "served_run_id", "day", "feature", "requests", "current_mean", "mean_shift_std_units", "drift_flag"
    )


def traffic_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The monitoring dashboard as one long table of panels: (panel, series, window_start, value).

    Panels: request_rate (1-minute windows, by endpoint/status), latency_p95
    (5-minute windows), predictions_by_class, error_rate (5-minute windows, by
    type), model_loaded (share of prediction requests served by a loaded model),
    drift_score and drift_flag (latest checkpoint per served model and feature).
    """
    scored = scored_requests(spark, folder).checkpoint(eager=True)
    rate = monitoring.request_rate(scored).select(
        F.lit("request_rate").alias("panel"),
        F.concat_ws(" ", "endpoint", "status").alias("series"),
        "window_start",
        F.col("rate").alias("value"),
    )
    p95 = monitoring.latency_quantile(scored).select(
        F.lit("latency_p95").alias("panel"), F.lit("p95").alias("series"), "window_start", F.col("latency_seconds").alias("value")
    )
    classes = monitoring.predictions_by_class(scored).select(
        F.lit("predictions_by_class").alias("panel"),
        F.col("predicted_class").alias("series"),
        F.lit(None).cast("timestamp").alias("window_start"),
        F.col("predictions").cast("double").alias("value"),
    )
    errors = monitoring.error_rate(scored).select(
        F.lit("error_rate").alias("panel"), F.col("type").alias("series"), "window_start", F.col("rate").alias("value")
    )
    loaded = scored.agg(
        F.avg(F.when(F.col("status") != spec.MODEL_MISSING, 1.0).otherwise(0.0)).alias("value")
    ).select(
        F.lit("model_loaded").alias("panel"),
        F.lit("share").alias("series"),
        F.lit(None).cast("timestamp").alias("window_start"),
        "value",
    )
    snap = drift_snapshot(spark, folder, scored=scored).filter(F.col("feature").isNotNull())
    dscore = snap.select(
        F.lit("drift_score").alias("panel"),
        F.concat_ws(" ", "served_run_id", "feature").alias("series"),
        F.lit(None).cast("timestamp").alias("window_start"),
        F.col("mean_shift_std_units").alias("value"),
    )
    dflag = snap.select(
        F.lit("drift_flag").alias("panel"),
        F.concat_ws(" ", "served_run_id", "feature").alias("series"),
        F.lit(None).cast("timestamp").alias("window_start"),
        F.col("drift_flag").cast("double").alias("value"),
    )
    return rate.unionByName(p95).unionByName(classes).unionByName(errors).unionByName(loaded).unionByName(dscore).unionByName(dflag)


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct prediction request body checked as the service does: validity, first fault, columns."""
    t = Tables(spark, folder)
    checked = request_check(monitoring.prediction_requests(t.api_requests))
    return checked.select("request_id", "valid", "reason", "columns").dropDuplicates(["request_id"])
