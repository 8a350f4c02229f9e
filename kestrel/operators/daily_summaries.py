"""Small daily summaries of the scored request log, kept up to date load by load.

A summary holds counts, sums and a KLL sketch of latencies for one day and served
model. All of these can be merged, so longer spans are reported without the log.

The store has two append-only tables. ``requests`` has the ids of each day's counted
requests, so that a request logged again is known. ``summaries`` has a row for each day,
model and load that changed it; the last load's row holds for the whole day. Each load is
one new partition of both, and counts once its summaries are written, which
comes last: an interrupted load leaves nothing behind that is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.functions.columns import utc_day
from kestrel.operators.bundle import read_if_any

#: Size of a latency sketch; ranks are off by under half a hundredth of the count.
SKETCH_K = 1024
KEYS = ["day", "served_run_id"]
COUNTS = ["requests", "successes", "failures", "alerts", "scored", "probability_sum", "amounts", "amount_sum", "timed"]
SUMMARY_SCHEMA = (
    "day date, served_run_id string, requests bigint, successes bigint, failures bigint, alerts bigint, scored bigint, "
    "probability_sum double, amounts bigint, amount_sum double, timed bigint, latencies binary, load string"
)


def summarise(scored: DataFrame) -> DataFrame:
    """One summary per day and served model of the given requests."""
    ok = F.col("status") == spec.SUCCESS
    of_ok = lambda name: F.when(ok, F.col(name))
    return scored.groupBy(utc_day(F.col("received_at")).alias("day"), "served_run_id").agg(
        F.count("*").alias("requests"),
        F.count_if(ok).alias("successes"),
        F.count_if(~ok).alias("failures"),
        F.count_if(ok & (F.col("predicted_class") == 1)).alias("alerts"),
        F.count(of_ok("fraud_probability")).alias("scored"),
        F.coalesce(F.sum(of_ok("fraud_probability")), F.lit(0.0)).alias("probability_sum"),
        F.count(of_ok(spec.AMOUNT)).alias("amounts"),
        F.coalesce(F.sum(of_ok(spec.AMOUNT)), F.lit(0.0)).alias("amount_sum"),
        F.count(of_ok("latency_seconds")).alias("timed"),
        F.kll_sketch_agg_double(of_ok("latency_seconds").cast("double"), SKETCH_K).alias("latencies"),
    )


def merged(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summaries added up per `keys`."""
    return parts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in COUNTS), F.kll_merge_agg_double("latencies", SKETCH_K).alias("latencies"))


def _all_summaries(spark: SparkSession, store: str) -> DataFrame:
    return read_if_any(spark, f"{store}/summaries", SUMMARY_SCHEMA)


def summaries(spark: SparkSession, store: str) -> DataFrame:
    """The current summary of each day and served model."""
    last = Window.partitionBy(*KEYS).orderBy(F.desc("load"))
    return _all_summaries(spark, store).withColumn("_n", F.row_number().over(last)).filter("_n = 1").drop("_n", "load")


def add_load(scored: DataFrame, store: str) -> None:
    """Add the requests of one load, each request_id once, to the summaries of their days."""
    spark = scored.sparkSession
    loads = [r["load"] for r in _all_summaries(spark, store).select("load").distinct().collect()]
    # Names sort by number; each attempt has its own, so that nothing has to be written over.
    load = f"{len(loads) + 1:09d}-{uuid.uuid4().hex[:8]}"
    known = read_if_any(spark, f"{store}/requests", "request_id string, day date, load string").filter(F.col("load").isin(loads))
    day = utc_day(F.col("received_at"))
    # Copies carry the same time, so a request can only be known from its own day.
    new = scored.join(known.select("request_id", "day"), (scored["request_id"] == known["request_id"]) & (day == known["day"]), "left_anti")
    new = new.select("request_id", "received_at", "served_run_id", "status", "predicted_class", "fraud_probability", spec.AMOUNT, "latency_seconds")
    new = new.checkpoint()
    new.select("request_id", day.alias("day")).write.parquet(f"{store}/requests/load={load}")
    fresh = summarise(new)
    changed = summaries(spark, store).join(fresh.select(F.col("day").alias("_day"), F.col("served_run_id").alias("_run")), F.col("day").eqNullSafe(F.col("_day")) & F.col("served_run_id").eqNullSafe(F.col("_run")), "left_semi")
    merged(fresh.unionByName(changed), KEYS).write.parquet(f"{store}/summaries/load={load}")


def weekly_report(daily: DataFrame, qs: Sequence[float] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Traffic, alerts, means and latency quantiles per week (its Monday) and served model."""
    weeks = merged(daily.withColumn("week", F.trunc("day", "week")), ["week", "served_run_id"])
    mean = lambda total, n: F.when(F.col(n) > 0, F.col(total) / F.col(n))
    quantile = lambda q: F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_double("latencies", F.lit(q)))
    return weeks.select(
        "week", "served_run_id", "requests", "successes", "failures", "alerts",
        mean("probability_sum", "scored").alias("mean_probability"), mean("amount_sum", "amounts").alias("mean_amount"), "timed",
        *(quantile(q).alias(f"latency_p{round(100 * q)}") for q in qs),
    )
