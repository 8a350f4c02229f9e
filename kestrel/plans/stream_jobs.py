"""Named streaming jobs. Each reads its table as a stream (file source), runs to
the end of the available input (``availableNow``) with checkpoints under a
fresh work folder, and returns what the sinks hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.operators import drift, models, monitoring, thresholds
from kestrel.operators.ordered import positions
from kestrel.session import work_dir
from kestrel.sources.records import feature_json
from kestrel.sources.tables import API_REQUESTS, TXN_MESSAGES, Tables
from kestrel.streaming import monitor, recovery, scorer


def run_scorer(
    spark: SparkSession,
    folder: str,
    run_id: str | None = None,
    out: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Score the topic dump with a stored run: predictions and dead letters as JSON folders."""
    t = Tables(spark, folder)
    run_id = run_id or models.default_logistic_run(t.model_runs, t.model_terms)
    info = models.run_info(t.model_runs, run_id)
    model = models.load_terms(t.model_terms, run_id)  # fails at start when the run has no terms
    out = out or work_dir(spark, "stream_scoring")
    src = scorer.read_topic(spark, "parquet", source_path or t.stream_path(TXN_MESSAGES), max_files_per_trigger=max_files_per_trigger)
    valid, rejected = scorer.checked_messages(src)
    q1 = scorer.start_json_sink(
        scorer.predictions(valid, model, run_id, info["threshold"]), f"{out}/predictions", f"{out}/_checkpoints/predictions"
    )
    q2 = scorer.start_json_sink(scorer.dead_letters(rejected), f"{out}/dead_letters", f"{out}/_checkpoints/dead_letters")
    for q in (q1, q2):
        q.awaitTermination()
    return out


def _read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def stream_fraud_scoring(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    out = run_scorer(spark, folder, run_id)
    return _read_json(spark, f"{out}/predictions", scorer.PREDICTION_SCHEMA)


def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    out = run_scorer(spark, folder)
    return _read_json(spark, f"{out}/dead_letters", scorer.DEAD_LETTER_SCHEMA)


def prediction_display(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The console view of the scorer's predictions (console sink in production)."""
    return scorer.display_columns(stream_fraud_scoring(spark, folder, run_id))


def prediction_output(spark: SparkSession, out: str) -> DataFrame:
    """All predictions under `out`: the stream scorer's and those recovered from its dead letters."""
    return _read_json(spark, f"{out}/predictions", scorer.PREDICTION_SCHEMA).unionByName(
        _read_json(spark, f"{out}/recovered", scorer.PREDICTION_SCHEMA)
    )


def dead_letter_recovery(spark: SparkSession, folder: str, run_id: str | None = None, out: str | None = None) -> DataFrame:
    """Score the dead letters that the service's more tolerant rules can read; name the exact fault of the rest.

    `out` is a folder of `run_scorer`, which first takes up new messages (a fresh one by default).
    Recovered predictions go to recovered/, which `prediction_output` reads together with the
    scorer's own: a stream's output folder takes no files from others. The rest goes to unrecovered/.
    A letter is worked off once, by the model of that run. Returns one row per dead letter so far.
    """
    t = Tables(spark, folder)
    run_id = run_id or models.default_logistic_run(t.model_runs, t.model_terms)
    out = run_scorer(spark, folder, run_id, out)
    threshold, model = models.run_info(t.model_runs, run_id)["threshold"], models.load_terms(t.model_terms, run_id)
    checked = recovery.read_letters(spark, f"{out}/dead_letters")
    outputs = {"recovered": recovery.recovered(checked, model, run_id, threshold), "unrecovered": recovery.unrecovered(checked)}
    for q in [scorer.start_json_sink(rows, f"{out}/{name}", f"{out}/_checkpoints/{name}") for name, rows in outputs.items()]:
        q.awaitTermination()
    scored = _read_json(spark, f"{out}/recovered", scorer.PREDICTION_SCHEMA)
    rest = _read_json(spark, f"{out}/unrecovered", recovery.UNRECOVERED_SCHEMA)
    none = F.array().cast("array<string>")
    return scored.select(
        *scorer.MESSAGE_KEYS, F.lit(True).alias("recovered"), F.lit(None).cast("string").alias("reason"), none.alias("columns"),
        "fraud_probability", "predicted_class", "model_version",
    ).unionByName(
        rest.select(*scorer.MESSAGE_KEYS, F.lit(False).alias("recovered"), "reason", "columns"), allowMissingColumns=True
    )


def replay_evaluation(spark: SparkSession, folder: str, run_id: str | None = None, out: str | None = None) -> DataFrame:
    """Send labelled transactions through the topic and the stream scorer, and measure its alerts per extract.

    Every row becomes one message of the features alone. Its key carries txn_id and snapshot,
    so that outcomes meet the labels after the stream. The topic, predictions, dead letters
    and checkpoints are kept under `out`; a call with the same folder takes up where an
    interrupted one ended. The run defaults to the latest one that can score.
    """
    t = Tables(spark, folder)
    if run_id is None:
        latest = models.usable_runs(t.model_runs, t.model_terms).orderBy(F.desc("started_at"), F.desc("run_id")).first()
        if latest is None:
            raise models.ModelError("no stored run can score")
        run_id = latest["run_id"]
    out = out or work_dir(spark, "replay")
    # Numbered as columns, which are far smaller than the messages.
    rows = positions(t.card_txns.select("txn_id", "snapshot", *spec.FEATURES), [], "txn_id", [], name="offset")
    messages = rows.select(
        F.lit("replay").alias("topic"), F.lit(0).alias("partition"), F.col("offset").cast("long").alias("offset"),
        F.current_timestamp().alias("msg_ts"), F.to_json(F.struct("txn_id", "snapshot")).cast("binary").alias("key"),
        feature_json().cast("binary").alias("value"),
    )
    messages.write.mode("ignore").parquet(f"{out}/topic")
    run_scorer(spark, folder, run_id, out, source_path=f"{out}/topic")

    key = F.from_json(F.col("key").cast("string"), "txn_id bigint, snapshot string")
    sent = spark.read.parquet(f"{out}/topic").select("offset", key.alias("key")).select("offset", "key.txn_id", "key.snapshot")
    scored = _read_json(spark, f"{out}/predictions", scorer.PREDICTION_SCHEMA).select("offset", "predicted_class", F.lit(True).alias("scored"))
    dead = _read_json(spark, f"{out}/dead_letters", scorer.DEAD_LETTER_SCHEMA)
    seen = sent.join(scored.union(dead.select("offset", F.lit(None).cast("int"), F.lit(False))), "offset")
    # A transaction sent twice was scored alike both times.
    txns = seen.groupBy("snapshot", "txn_id").agg(
        F.count("*").alias("messages"), F.count_if("scored").alias("scored"), F.max("predicted_class").alias("predicted_class")
    )
    labels = t.card_txns.select("txn_id", spec.LABEL).dropDuplicates(["txn_id"])
    txns, flagged = txns.join(labels, "txn_id", "left"), F.coalesce(F.col("predicted_class") == 1, F.lit(False))
    cell = lambda label, hit: F.count_if((F.col("scored") > 0) & (F.col(spec.LABEL) == label) & (flagged if hit else ~flagged))
    found = txns.groupBy("snapshot").agg(
        F.sum("messages").alias("messages"), F.sum("scored").alias("scored"), F.sum(F.col("messages") - F.col("scored")).alias("dead_letters"),
        cell(0, False).alias("_tn"), cell(0, True).alias("_fp"), cell(1, False).alias("_fn"), cell(1, True).alias("_tp"),
    )
    return found.select("snapshot", "messages", "scored", "dead_letters", *thresholds._metrics(*map(F.col, ("_tn", "_fp", "_fn", "_tp"))))


def _requests_stream(
    spark: SparkSession, folder: str, source_path: str | None, max_files: int | None, delay: str | None = None
) -> DataFrame:
    t = Tables(spark, folder)
    src = monitor.read_requests(spark, "parquet", source_path or t.stream_path(API_REQUESTS), max_files)
    return monitor.scored_stream(src, t.model_runs, t.model_terms, delay)


def _append_each_batch(path: str):
    """Append each micro-batch's complete result, tagged with its batch id (nothing is rewritten)."""

    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("batch_id", F.lit(epoch).cast("long")).write.mode("append").parquet(path)

    return write


def _latest_batch(spark: SparkSession, path: str) -> DataFrame:
    snapshots = spark.read.parquet(path)
    latest = snapshots.agg(F.max("batch_id")).first()[0]
    # A batch that was written but not committed is written again after a restart, with the same rows.
    return snapshots.filter(F.col("batch_id") == latest).drop("batch_id").distinct()


def stream_outcome_counts(
    spark: SparkSession, folder: str, out: str | None = None, source_path: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running counts of prediction requests by status, each request_id once."""
    out = out or work_dir(spark, "stream_outcomes")
    counts = _requests_stream(spark, folder, source_path, max_files).groupBy("endpoint", "status").agg(
        F.count("*").alias("requests")
    )
    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_append_each_batch(f"{out}/counts"))
        .option("checkpointLocation", f"{out}/_checkpoints/counts")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return _latest_batch(spark, f"{out}/counts")


def _updated(df: DataFrame, path: str, checkpoint: str, keys: list[str]) -> DataFrame:
    """Run the stream to its present end and return each key's latest row, windows still open included."""
    q = (
        df.writeStream.outputMode("update")
        .foreachBatch(_append_each_batch(path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    rows = df.sparkSession.read.parquet(path)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_latest"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}") for c in df.columns])


def stream_request_drift(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    source_path: str | None = None,
    max_files: int | None = None,
    window: int = spec.DRIFT_WINDOW,
    interval: int = spec.DRIFT_INTERVAL,
) -> DataFrame:
    """The request drift monitor kept up to date over the log as a stream; scored against each model's baseline."""
    t = Tables(spark, folder)
    out = out or work_dir(spark, "stream_drift")
    q = (
        monitoring.successes(_requests_stream(spark, folder, source_path, max_files))
        .writeStream.foreachBatch(monitor.drift_batch_writer(out, window, interval))
        .option("checkpointLocation", f"{out}/_checkpoints/drift")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    rows = monitor.drift_checkpoints(spark, out)
    base = drift.job_baseline(t.drift_baselines)
    served = t.model_runs.select(F.col("run_id").alias("served_run_id"), "job_id").join(base, "job_id").drop("job_id")
    joined = rows.join(served, ["served_run_id", "feature"])
    return drift.scored_drift(joined).select(
        "served_run_id", "checkpoint", "feature", "window_rows", "reference_mean", "current_mean", "mean_shift_std_units", "drift_flag"
    )


def stream_request_rates(
    spark: SparkSession, folder: str, out: str | None = None, delay: str = monitor.WINDOW_DELAY
) -> DataFrame:
    """Request rates (1-minute windows) and error rates (5-minute windows) from the log as a stream.

    Long form: (window_start, window_end, kind, series, count, rate), kind 'requests' or 'errors'.
    """
    out = out or work_dir(spark, "stream_rates")
    scored = _requests_stream(spark, folder, None, None, delay)
    window = ["window_start", "window_end"]
    req = _updated(monitor.window_counts(scored), f"{out}/requests", f"{out}/_checkpoints/requests", [*window, "endpoint", "status"])
    err = _updated(monitor.window_errors(scored), f"{out}/errors", f"{out}/_checkpoints/errors", [*window, "type"])
    req = req.select(
        "window_start", "window_end", F.lit("requests").alias("kind"), F.concat_ws(" ", "endpoint", "status").alias("series"),
        F.col("requests").alias("count"), "rate",
    )
    err = err.select(
        "window_start", "window_end", F.lit("errors").alias("kind"), F.col("type").alias("series"), F.col("errors").alias("count"), "rate"
    )
    return req.unionByName(err)


def stream_latency_p95(
    spark: SparkSession, folder: str, out: str | None = None, delay: str = monitor.WINDOW_DELAY
) -> DataFrame:
    """Windowed p95 latency (5-minute windows); requests later than `delay` are left out."""
    out = out or work_dir(spark, "stream_latency")
    latency = monitor.window_latency(_requests_stream(spark, folder, None, None, delay))
    return _updated(latency, f"{out}/latency", f"{out}/_checkpoints/latency", ["window_start", "window_end"])
