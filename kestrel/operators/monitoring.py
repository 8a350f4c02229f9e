"""The scoring service replayed over its request log, and its monitoring metrics.

``score_requests`` gives every prediction request a status (success,
validation_error, model_missing, error), a rejection reason or a score from the
model that served it. The metric operators are aggregates over that table:
counters, cumulative histograms, sliding-window rates, interpolated latency
quantiles and per-model daily traffic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.functions.columns import utc_day
from kestrel.functions.scoring import alert, joined_probability
from kestrel.operators.models import HAS_TERMS, models_for_join
from kestrel.sources.payloads import request_check

ERROR_TYPES = {
    spec.MODEL_MISSING: "model_missing",
    spec.VALIDATION_ERROR: "validation_error",
    spec.ERROR: "internal_error",
}
SLIDE_SECONDS = 15


def prediction_requests(requests: DataFrame) -> DataFrame:
    """Rows of the prediction endpoint; a repeated log row is a copy."""
    return requests.filter(F.col("endpoint") == spec.PREDICT_ENDPOINT)


def score_requests(requests: DataFrame, runs: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per distinct prediction request: status, reason, features and score.

    Copies go after scoring, so that no request body is shuffled.
    """
    return score_log_rows(requests, runs, terms).dropDuplicates(["request_id"])


def score_log_rows(requests: DataFrame, runs: DataFrame, terms: DataFrame) -> DataFrame:
    """Each log row of the prediction endpoint, copies included, with its status, reason, features and score.

    Status, first match wins: model_missing (no served model, or one without
    terms), validation_error (the body fails the request rule), error (an
    internal fault was logged), else success. Score columns are set for
    successes only.
    """
    checked = request_check(prediction_requests(requests))
    table = models_for_join(runs, terms).withColumnRenamed("run_id", "served_run_id")
    joined = checked.join(table, "served_run_id", "left")
    status = (
        F.when(F.col("served_run_id").isNull() | F.col(HAS_TERMS).isNull(), F.lit(spec.MODEL_MISSING))
        .when(~F.col("valid"), F.lit(spec.VALIDATION_ERROR))
        .when(F.col("fault").isNotNull(), F.lit(spec.ERROR))
        .otherwise(F.lit(spec.SUCCESS))
    )
    out = joined.withColumn("status", status)
    ok = F.col("status") == spec.SUCCESS
    p = F.when(ok, joined_probability())
    return out.select(
        "request_id",
        "received_at",
        "endpoint",
        "served_run_id",
        "latency_seconds",
        "status",
        F.when(F.col("status") == spec.VALIDATION_ERROR, F.col("reason"))
        .when(F.col("status") == spec.ERROR, F.col("fault"))
        .alias("reason"),
        p.alias("fraud_probability"),
        # Without a score there is no alert.
        F.when(ok, F.coalesce(alert(p, F.col("threshold")), F.lit(0))).alias("predicted_class"),
        F.when(ok, F.col("threshold")).alias("threshold"),
        F.when(ok, F.col("served_run_id")).alias("model_version"),
        F.when(ok, F.col("candidate")).alias("model_type"),
        F.when(ok, F.col("job_id")).alias("job_id"),
        *spec.FEATURES,
    )


def request_log(scored: DataFrame) -> DataFrame:
    """The request log table: id, status, result or reason; no raw features."""
    return scored.select(
        "request_id",
        "received_at",
        "status",
        "reason",
        "fraud_probability",
        "predicted_class",
        "threshold",
        "model_version",
        "model_type",
        "latency_seconds",
    )


def successes(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("status") == spec.SUCCESS)


def outcome_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("endpoint", "status").agg(F.count("*").alias("requests"))


def error_type(status: Column) -> Column:
    expr = None
    for k, v in ERROR_TYPES.items():
        expr = F.when(status == k, F.lit(v)) if expr is None else expr.when(status == k, F.lit(v))
    return expr


def error_counts(scored: DataFrame) -> DataFrame:
    failed = scored.filter(F.col("status") != spec.SUCCESS)
    return failed.groupBy(error_type(F.col("status")).alias("type")).agg(F.count("*").alias("errors"))


def predictions_by_class(scored: DataFrame) -> DataFrame:
    return (
        successes(scored)
        .groupBy(F.col("predicted_class").cast("string").alias("predicted_class"))
        .agg(F.count("*").alias("predictions"))
    )


def cumulative_histogram(values: DataFrame, column: str, bounds: Sequence[float]) -> DataFrame:
    """Cumulative buckets (value ≤ bound, a final +inf bound), total count and sum; one scan."""
    all_bounds = [float(b) for b in bounds] + [float("inf")]
    x = F.col(column)
    agg = values.filter(x.isNotNull()).agg(
        *[F.count_if(x <= F.lit(b)).alias(f"_c{i}") for i, b in enumerate(all_bounds)],
        F.count("*").alias("total_count"),
        F.sum(x).alias("total_sum"),
    )
    rows = F.array(
        *[
            F.struct(F.lit(b).alias("upper_bound"), F.col(f"_c{i}").alias("cumulative_count"))
            for i, b in enumerate(all_bounds)
        ]
    )
    return agg.select(F.explode(rows).alias("_b"), "total_count", F.coalesce("total_sum", F.lit(0.0)).alias("total_sum")).select(
        "_b.upper_bound", "_b.cumulative_count", "total_count", "total_sum"
    )


def probability_histogram(scored: DataFrame, bounds: Sequence[float] = spec.PROBABILITY_BOUNDS) -> DataFrame:
    return cumulative_histogram(successes(scored), "fraud_probability", bounds)


def latency_histogram(scored: DataFrame, bounds: Sequence[float] = spec.LATENCY_BOUNDS) -> DataFrame:
    return cumulative_histogram(successes(scored), "latency_seconds", bounds)


def sliding_counts(
    rows: DataFrame, groups: Sequence[str], counts: dict[str, Column], range_seconds: int, slide_seconds: int, ts: str = "received_at"
) -> DataFrame:
    """Counts over sliding windows [window_start, window_end): `counts` maps names to count aggregates.

    Rows are counted once, in panes that every window is made of; only the panes' counts
    are spread over the windows that hold them.
    """
    pane, slide, length = (1_000_000 * x for x in (math.gcd(range_seconds, slide_seconds), slide_seconds, range_seconds))
    start = F.unix_micros(ts)
    panes = rows.groupBy((start - F.pmod(start, F.lit(pane))).alias("_pane"), *groups).agg(*(c.alias(name) for name, c in counts.items()))
    latest = F.col("_pane") - F.pmod(F.col("_pane"), F.lit(slide))
    first = F.explode(F.sequence(latest, latest - (length - 1) // slide * slide, F.lit(-slide).cast("long")))
    spread = panes.select("*", first.alias("_start")).filter(F.col("_start") > F.col("_pane") - length)
    out = spread.groupBy("_start", *groups).agg(*(F.sum(name).alias(name) for name in counts))
    return out.select(
        F.timestamp_micros("_start").alias("window_start"), F.timestamp_micros(F.col("_start") + length).alias("window_end"), *groups, *counts
    )


def request_rate(scored: DataFrame, range_seconds: int = 60, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Requests per second by endpoint and status over sliding windows [start, start + range)."""
    counts = sliding_counts(scored, ["endpoint", "status"], {"requests": F.count("*")}, range_seconds, slide_seconds)
    return counts.withColumn("rate", F.col("requests") / F.lit(float(range_seconds)))


def error_rate(scored: DataFrame, range_seconds: int = 300, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Failed requests per second by error type over sliding windows."""
    failed = scored.filter(F.col("status") != spec.SUCCESS).withColumn("type", error_type(F.col("status")))
    counts = sliding_counts(failed, ["type"], {"errors": F.count("*")}, range_seconds, slide_seconds)
    return counts.withColumn("rate", F.col("errors") / F.lit(float(range_seconds)))


def request_counters(scored: DataFrame) -> DataFrame:
    """All counters of the service from one aggregate: (counter, labels, value).

    outcomes by endpoint and status, errors by type, predictions by class, and traffic
    by served model and status.
    """
    sets = {"outcomes": ["endpoint", "status"], "errors": ["type"], "predictions": ["class"], "traffic": ["served_run_id", "status"]}
    ok = F.col("status") == spec.SUCCESS
    labels = scored.select(
        "endpoint", "status", "served_run_id", F.when(~ok, error_type(F.col("status"))).alias("type"),
        F.when(ok, F.col("predicted_class").cast("string")).alias("class"),
    )
    # Bits of the grouping number, first column highest, say which columns a row leaves out.
    columns = ["endpoint", "status", "served_run_id", "type", "class"]
    left_out = {name: sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in own) for name, own in sets.items()}
    found = labels.groupingSets([[F.col(c) for c in own] for own in sets.values()], *columns).agg(F.grouping_id().alias("_set"), F.count("*").alias("value"))
    counter = F.create_map(*(F.lit(x) for name, number in left_out.items() for x in (number, name)))[F.col("_set").cast("int")]
    named = F.map_from_arrays(F.array(*map(F.lit, columns)), F.array(*columns))
    own = F.create_map(*(x for name, c in sets.items() for x in (F.lit(name), F.array(*map(F.lit, c)))))
    out = found.select(counter.alias("counter"), named.alias("labels"), "value")
    # Other rows have no error type or no class.
    out = out.filter(~F.col("counter").isin("errors", "predictions") | F.col("labels")["type"].isNotNull() | F.col("labels")["class"].isNotNull())
    return out.select("counter", F.map_filter("labels", lambda k, v: F.array_contains(own[F.col("counter")], k)).alias("labels"), "value")


def bucket_quantile(cumulative: Column, n: Column, q: float, bounds: Sequence[float]) -> Column:
    """Quantile interpolated inside the first cumulative bucket reaching q × n.

    `cumulative` holds counts for each finite bound and then +inf. The +inf
    bucket answers the largest finite bound; the first bucket starts at 0.
    """
    b = F.array(*[F.lit(float(x)) for x in bounds])
    rank = n.cast("double") * F.lit(q)
    j = F.array_position(F.transform(cumulative, lambda c: c >= rank), True).cast("int")
    upper = F.element_at(b, F.least(j, F.lit(len(bounds))))
    lower = F.when(j > 1, F.element_at(b, F.greatest(j - 1, F.lit(1)))).otherwise(F.lit(0.0))
    below = F.when(j > 1, F.element_at(cumulative, F.greatest(j - 1, F.lit(1)))).otherwise(F.lit(0)).cast("double")
    inside = F.element_at(cumulative, j).cast("double") - below
    interp = lower + (upper - lower) * (rank - below) / inside
    return F.when(j > len(bounds), F.lit(float(bounds[-1]))).otherwise(interp)


def latency_quantile(
    scored: DataFrame,
    range_seconds: int = 300,
    q: float = 0.95,
    slide_seconds: int = SLIDE_SECONDS,
    bounds: Sequence[float] = spec.LATENCY_BOUNDS,
) -> DataFrame:
    """Per sliding window: the q-quantile of latency interpolated from histogram buckets, and n."""
    ok = successes(scored).filter(F.col("latency_seconds").isNotNull())
    x = F.col("latency_seconds")
    counts = {f"_c{i}": F.count_if(x <= F.lit(float(b))) for i, b in enumerate(bounds)} | {"n": F.count("*")}
    agg = sliding_counts(ok, [], counts, range_seconds, slide_seconds)
    cum = F.array(*[F.col(name) for name in counts])
    return agg.select("window_start", "window_end", bucket_quantile(cum, F.col("n"), q, bounds).alias("latency_seconds"), "n")


def version_traffic(scored: DataFrame) -> DataFrame:
    """Daily traffic, failures and alerts per served model (null served model is its own group)."""
    ok = F.col("status") == spec.SUCCESS
    agg = scored.groupBy(utc_day(F.col("received_at")).alias("day"), "served_run_id").agg(
        F.count("*").alias("requests"),
        F.count_if(ok).alias("successes"),
        F.count_if(~ok).alias("failures"),
        F.count_if(ok & (F.col("predicted_class") == 1)).alias("alerts"),
    )
    return agg.withColumn(
        "alert_share", F.when(F.col("successes") > 0, F.col("alerts") / F.col("successes").cast("double"))
    )


def approx_latency_quantiles(
    scored: DataFrame, qs: Sequence[float] = (0.5, 0.95, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Daily latency quantiles of successes, rank error at most n / accuracy; n exact."""
    ok = successes(scored).filter(F.col("latency_seconds").isNotNull())
    agg = ok.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.percentile_approx("latency_seconds", list(qs), accuracy).alias("_v"), F.count("*").alias("n")
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select("day", F.posexplode("_v").alias("_i", "latency_seconds"), "n").select(
        "day", F.element_at(qarr, F.col("_i") + 1).alias("q"), "latency_seconds", "n"
    )


def request_features(scored: DataFrame) -> DataFrame:
    """The feature log: each successful request's features as the service read them."""
    return successes(scored).select("request_id", "received_at", "served_run_id", *spec.FEATURES)
