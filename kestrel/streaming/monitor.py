"""Monitoring the request log as a stream.

* running counts of prediction requests by status (each request_id once);
* windowed request and error rates and windowed p95 latency, finalised by a
  watermark on the request time;
* the count-based drift monitor, which carries each model's last requests from
  one micro-batch to the next. Requests count when they arrive, by (received_at,
  request_id) inside a micro-batch, as the live service counts them. Numbering
  and window means are the batch monitor's own, so a model with much traffic
  spreads over many tasks.

Windowed outputs use update mode: every micro-batch returns the windows it changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.operators import drift, monitoring
from kestrel.operators.ordered import positions

REQUEST_SCHEMA = (
    "request_id string, received_at timestamp, endpoint string, payload string, "
    "latency_seconds double, served_run_id string, fault string"
)
WINDOW_DELAY = "10 minutes"


def read_requests(spark: SparkSession, fmt: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def scored_stream(requests: DataFrame, runs: DataFrame, terms: DataFrame, delay: str | None = None) -> DataFrame:
    """Prediction requests, each request_id once, replayed through the service rules.

    With `delay`, a watermark is set on received_at: windows forget requests
    that come later than that, and the request_ids before it. Without it no
    request is ever too late.
    """
    if delay is None:
        once = requests.dropDuplicates(["request_id"])
    else:
        once = requests.withWatermark("received_at", delay).dropDuplicates(["request_id", "received_at"])
    return monitoring.score_log_rows(once, runs, terms)


# The windowed aggregates below use the watermark that ``scored_stream`` sets
# on received_at; in update mode every batch returns the windows it changed.


def window_counts(scored: DataFrame, range_seconds: int = 60, slide_seconds: int = 15) -> DataFrame:
    """Requests per (window, endpoint, status); as far as they have come in."""
    w = F.window("received_at", f"{range_seconds} seconds", f"{slide_seconds} seconds")
    agg = scored.groupBy(w.alias("w"), "endpoint", "status").agg(
        F.count("*").alias("requests")
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "endpoint",
        "status",
        "requests",
        (F.col("requests") / F.lit(float(range_seconds))).alias("rate"),
    )


def window_errors(scored: DataFrame, range_seconds: int = 300, slide_seconds: int = 15) -> DataFrame:
    failed = scored.filter(F.col("status") != spec.SUCCESS).withColumn("type", monitoring.error_type(F.col("status")))
    w = F.window("received_at", f"{range_seconds} seconds", f"{slide_seconds} seconds")
    agg = failed.groupBy(w.alias("w"), "type").agg(F.count("*").alias("errors"))
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "type",
        "errors",
        (F.col("errors") / F.lit(float(range_seconds))).alias("rate"),
    )


def window_latency(
    scored: DataFrame, range_seconds: int = 300, q: float = 0.95, slide_seconds: int = 15
) -> DataFrame:
    ok = monitoring.successes(scored).filter(F.col("latency_seconds").isNotNull())
    x = F.col("latency_seconds")
    bounds = spec.LATENCY_BOUNDS
    w = F.window("received_at", f"{range_seconds} seconds", f"{slide_seconds} seconds")
    agg = ok.groupBy(w.alias("w")).agg(
        *[F.count_if(x <= F.lit(float(b))).alias(f"_c{i}") for i, b in enumerate(bounds)], F.count("*").alias("n")
    )
    cum = F.array(*[F.col(f"_c{i}") for i in range(len(bounds))], F.col("n"))
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        monitoring.bucket_quantile(cum, F.col("n"), q, bounds).alias("latency_seconds"),
        "n",
    )


def drift_batch_writer(out: str, window: int, interval: int, features: Sequence[str] = spec.FEATURES):
    """A ``foreachBatch`` function that carries the drift monitor from one micro-batch to the next.

    For each served model it keeps the last `window` requests with their
    positions, in ``<out>/recent/batch=<id>``. A micro-batch's requests are
    numbered after them, and the feature means of the checkpoints they complete
    go to ``<out>/checkpoints/batch=<id>``. Both follow from the batch and the
    one before it alone: a batch that is written again after a restart only adds
    equal rows, which readers drop.
    """
    columns = ["served_run_id", "position", *features]

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = batch.select("served_run_id", F.unix_micros("received_at").alias("_ts"), "request_id", *features)
        # Stored, because numbering reads its input twice and the stream's state should be read once.
        new = new.checkpoint(eager=True)
        new = positions(new, ["served_run_id"], "_ts", ["request_id"]).select(*columns)
        if epoch:
            recent = spark.read.schema(new.schema).parquet(f"{out}/recent/batch={epoch - 1}")
            recent = recent.dropDuplicates(["served_run_id", "position"])
        else:
            recent = new.limit(0)
        seen = recent.groupBy("served_run_id").agg(F.max("position").alias("_seen"))
        before = F.coalesce("_seen", F.lit(0))
        new = new.join(seen, "served_run_id", "left").withColumn("position", F.col("position") + before)
        rows = recent.unionByName(new.select(*columns)).checkpoint(eager=True)

        last = rows.groupBy("served_run_id").agg(F.max("position").alias("_last"))
        kept = rows.join(last, "served_run_id").where(F.col("position") > F.col("_last") - window)
        kept.select(*columns).write.mode("append").parquet(f"{out}/recent/batch={epoch}")
        means = drift.window_means(rows, ["served_run_id"], features, window, interval)
        means = means.join(seen, "served_run_id", "left").where(F.col("checkpoint") > before)
        means.drop("_seen").write.mode("append").parquet(f"{out}/checkpoints/batch={epoch}")

    return write


def drift_checkpoints(spark: SparkSession, out: str) -> DataFrame:
    """All checkpoints written so far: served_run_id, checkpoint, window_rows, feature, current_mean."""
    rows = spark.read.parquet(f"{out}/checkpoints").drop("batch")
    return rows.dropDuplicates(["served_run_id", "checkpoint", "feature"])
