"""Named jobs over labelled transactions and raw uploads: checks, quarantine,
summaries, fingerprints, CSV reading and topic publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.functions.columns import first_fault, utc_hour
from kestrel.operators import drift, validation
from kestrel.operators.fingerprint import snapshot_fingerprints
from kestrel.operators.joins import checked_broadcast
from kestrel.operators.ordered import positions
from kestrel.session import ensure_checkpoint_dir, work_dir
from kestrel.sources import uploads
from kestrel.sources.payloads import message_outcome
from kestrel.sources.records import publish, to_messages
from kestrel.sources.tables import CARD_TXNS, Tables, table_path

BACKFILL_PREFIX = "backfill/"


def backfill_snapshot(txns: DataFrame) -> str:
    """The backfill extract: the latest snapshot under ``backfill/``, else the largest snapshot."""
    name = txns.select("snapshot").filter(F.col("snapshot").startswith(BACKFILL_PREFIX)).agg(F.max("snapshot")).first()[0]
    if name is not None:
        return name
    row = txns.groupBy("snapshot").count().orderBy(F.col("count").desc(), F.col("snapshot")).first()
    if row is None:
        raise ValueError("card_txns has no snapshot")
    return row["snapshot"]


def dataset_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """The six ordered data checks over all labelled rows, reported whether they fail or not."""
    return validate_dataset(spark, folder, report_only=True)


def validate_dataset(spark: SparkSession, folder: str, report_only: bool = False) -> DataFrame:
    """The six ordered data checks over all labelled rows; fails on the first unless report_only."""
    t = Tables(spark, folder)
    return validation.validate_dataset(spark, t.card_txns, report_only=report_only)


def validate_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_by_snapshot(Tables(spark, folder).card_txns)


def row_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rejected transactions with their first fault; with `out`, also write trainable/ and quarantined/."""
    txns = Tables(spark, folder).card_txns
    if out is not None:
        validation.write_quarantine(txns, f"{out}/trainable", f"{out}/quarantined")
    return validation.row_quarantine(txns)


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return validation.dataset_summary(Tables(spark, folder).card_txns)


def dataset_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_fingerprints(Tables(spark, folder).card_txns)


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.csv_ingest(Tables(spark, folder).upload_lines)


def csv_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.csv_bad_lines(Tables(spark, folder).upload_lines)


def upload_to_snapshot(spark: SparkSession, folder: str, snapshot: str = "uploads", out: str | None = None) -> DataFrame:
    """Turn uploaded CSV files into one labelled snapshot that can be trained on.

    Writes under `out`: card_txns.parquet (the accepted lines; `retrain_champion` takes
    the folder as `uploads`), quarantined/ (every other data line, with the reason),
    fingerprint/ and summary/. An accepted line's txn_id follows from its file's place among
    the file names and its number, so it does not depend on the order of the input.
    """
    out, lines = out or work_dir(spark, "snapshot"), Tables(spark, folder).upload_lines
    ensure_checkpoint_dir(spark)
    reason, _ = first_fault()
    rows = uploads.csv_ingest(lines).withColumn("reason", reason).checkpoint()
    files = positions(lines.select("file_name").distinct(), [], "file_name", [], name="file_no")
    longest = lines.agg(F.coalesce(F.max("line_no"), F.lit(0))).first()[0] + 1
    accepted = rows.filter(F.col("reason").isNull()).join(files, "file_name").select(
        F.lit(snapshot).alias("snapshot"), (F.col("file_no") * longest + F.col("line_no")).cast("long").alias("txn_id"),
        "file_name", "line_no", *spec.LABELLED_COLUMNS,
    )
    accepted.write.parquet(table_path(out, CARD_TXNS))
    bad = uploads.csv_bad_lines(lines).select("file_name", "line_no", "reason")
    bad.union(rows.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")).write.parquet(f"{out}/quarantined")
    written = Tables(spark, out).card_txns
    snapshot_fingerprints(written).write.parquet(f"{out}/fingerprint")
    validation.dataset_summary(written).write.parquet(f"{out}/summary")
    return written


def upload_headers(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.upload_headers(Tables(spark, folder).upload_lines)


def first_rows(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    return uploads.first_rows(uploads.csv_ingest(Tables(spark, folder).upload_lines), n)


def transaction_replay(
    spark: SparkSession, folder: str, limit: int | None = None, target: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Labelled rows as topic messages of the 30 features, in txn_id order; with `target`,
    also append them to that topic (``fmt="kafka"``) or folder."""
    messages = to_messages(Tables(spark, folder).card_txns, limit=limit)
    if target is not None:
        publish(messages, target, fmt)
    return messages


def baseline_stats(
    spark: SparkSession, folder: str, snapshot: str | None = None, job_id: str | None = None, store: str | None = None
) -> DataFrame:
    """Drift baseline over trainable rows (optionally one snapshot); with `store` and `job_id`,
    also append it to the baseline table under that job."""
    df = Tables(spark, folder).card_txns
    if snapshot is not None:
        df = df.filter(F.col("snapshot") == snapshot)
    base = drift.baseline_stats(validation.trainable_rows(df))
    if store is not None:
        if job_id is None:
            raise ValueError("storing a baseline needs the training job's id")
        drift.write_baseline(base, job_id, store)
    return base


def drift_score(spark: SparkSession, folder: str, job_id: str | None = None, snapshot: str | None = None) -> DataFrame:
    """Current transactions against a stored baseline (default: latest job with a baseline)."""
    t = Tables(spark, folder)
    job_id = job_id or drift.default_job(t.model_runs, t.drift_baselines)
    base = drift.single_row_baseline(spark, job_id, t.drift_baselines)
    cur = t.card_txns
    if snapshot is not None:
        cur = cur.filter(F.col("snapshot") == snapshot)
    return drift.drift_score_table(cur.dropDuplicates(["txn_id"]), base.drop("job_id"))


def rolling_drift(
    spark: SparkSession,
    folder: str,
    job_id: str | None = None,
    snapshot: str | None = None,
    window: int = spec.DRIFT_WINDOW,
    interval: int = spec.DRIFT_INTERVAL,
) -> DataFrame:
    """The drift monitor replayed over one snapshot (default: the backfill extract) in (Time, txn_id) order."""
    t = Tables(spark, folder)
    snapshot = snapshot or backfill_snapshot(t.card_txns)
    job_id = job_id or drift.default_job(t.model_runs, t.drift_baselines)
    base = drift.single_row_baseline(spark, job_id, t.drift_baselines).drop("job_id")
    rows = validation.trainable_rows(t.card_txns.filter(F.col("snapshot") == snapshot))
    watched = drift.watched_features(t.drift_baselines) or spec.FEATURES[:1]
    means = drift.rolling_means(rows, ["snapshot"], "Time", ["txn_id"], watched, window, interval)
    joined = means.join(checked_broadcast(base), "feature")
    return drift.scored_drift(joined).select(
        "checkpoint", "feature", "window_rows", "reference_mean", "current_mean", "mean_shift_std_units", "drift_flag"
    )


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of topic messages by validation outcome, each (topic, partition, offset) once."""
    msgs = Tables(spark, folder).txn_messages.dropDuplicates(["topic", "partition", "offset"])
    checked = message_outcome(msgs)
    return checked.groupBy(utc_hour(F.col("msg_ts")).alias("hour"), "outcome").agg(F.count("*").alias("messages"))
