"""Drift baselines and drift scores.

A baseline holds a feature's training mean and sample deviation. A drift score
is ``|current mean − baseline mean| / max(std, 1e-9)``, flagged at 3.

The rolling monitor (last W rows against the baseline, recomputed every I rows)
is computed from block sums: rows get their position in order, positions are
cut into blocks of gcd(W, I) rows, each block is summed once and fanned out to
the few checkpoints whose window covers it, and the checkpoint sums are added
up. That equals a row-by-row sliding window and never holds a window in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.functions.columns import drift_flag, drift_score
from kestrel.operators.joins import checked_broadcast
from kestrel.operators.ordered import positions


def baseline_stats(df: DataFrame, features: Sequence[str] = spec.BASELINE_FEATURES) -> DataFrame:
    """Mean, sample standard deviation (null for one row) and row count per feature, in order."""
    agg = df.agg(
        *[F.avg(f).alias(f"_m{i}") for i, f in enumerate(features)],
        *[F.stddev_samp(f).alias(f"_s{i}") for i, f in enumerate(features)],
        F.count("*").alias("rows"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("_pos"),
                F.lit(f).alias("feature"),
                F.col(f"_m{i}").alias("mean"),
                F.when(F.col("rows") > 1, F.col(f"_s{i}")).alias("std"),
            )
            for i, f in enumerate(features)
        ]
    )
    return (
        agg.select(F.explode(rows).alias("_r"), "rows")
        .select("_r._pos", "_r.feature", "_r.mean", "_r.std", "rows")
        .orderBy("_pos")
        .drop("_pos")
    )


def write_baseline(baseline: DataFrame, job_id: str, path: str) -> None:
    """Store a baseline under its training job's id (appended to the baseline table)."""
    baseline.select(F.lit(job_id).alias("job_id"), "feature", "mean", "std").write.mode("append").parquet(path)


def job_baseline(baselines: DataFrame, features: Sequence[str] = spec.FEATURES) -> DataFrame:
    """Baseline rows whose feature is one of the model features (exact case)."""
    return baselines.filter(F.col("feature").isin(*features)).select(
        "job_id", "feature", F.col("mean").alias("reference_mean"), F.col("std").alias("reference_std")
    )


def watched_features(baselines: DataFrame, features: Sequence[str] = spec.FEATURES) -> list[str]:
    """Those of `features` that any baseline row names, in their own order."""
    named = {r["feature"] for r in job_baseline(baselines, features).select("feature").distinct().collect()}
    return [f for f in features if f in named]


def default_job(runs: DataFrame, baselines: DataFrame) -> str | None:
    """The job with the latest started_at among jobs that have baseline rows."""
    row = (
        runs.join(baselines.select("job_id").distinct(), "job_id", "left_semi")
        .orderBy(F.col("started_at").desc(), F.col("job_id").desc())
        .select("job_id")
        .first()
    )
    return None if row is None else row["job_id"]


def feature_means(df: DataFrame, groups: Sequence[str] = (), features: Sequence[str] = spec.FEATURES) -> DataFrame:
    """Long form (groups..., feature, current_mean): means skipping null and NaN; infinities count."""
    aggs = [F.avg(F.when(~F.isnan(F.col(f)), F.col(f))).alias(f"_m{i}") for i, f in enumerate(features)]
    agg = df.groupBy(*groups).agg(F.count("*").alias("_n"), *aggs)
    rows = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f"_m{i}").alias("current_mean")) for i, f in enumerate(features)]
    )
    return agg.select(*groups, "_n", F.explode(rows).alias("_r")).select(*groups, "_n", "_r.feature", "_r.current_mean")


def scored_drift(joined: DataFrame) -> DataFrame:
    score = drift_score(F.col("current_mean"), F.col("reference_mean"), F.col("reference_std"))
    return joined.withColumn("mean_shift_std_units", score).withColumn(
        "drift_flag", drift_flag(F.col("mean_shift_std_units"))
    )


def drift_score_table(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Each baseline feature of one job against the current rows' mean."""
    means = feature_means(current).drop("_n")
    joined = checked_broadcast(baseline).join(means, "feature", "left")
    return scored_drift(joined).select(
        "feature", "reference_mean", "reference_std", "current_mean", "mean_shift_std_units", "drift_flag"
    )


def rolling_means(
    rows: DataFrame,
    groups: Sequence[str],
    key: str,
    tiebreak: Sequence[str],
    features: Sequence[str],
    window: int = spec.DRIFT_WINDOW,
    interval: int = spec.DRIFT_INTERVAL,
) -> DataFrame:
    """Per group (at least one column) and checkpoint k = interval, 2·interval, … ≤ group size: the mean of each
    feature over the last min(k, window) rows in (key, tiebreak) order.

    Long form: (groups..., checkpoint, window_rows, feature, current_mean).
    """
    groups = list(groups)
    if not groups:
        raise ValueError("rolling_means needs at least one group column")
    numbered = positions(rows.select(*groups, key, *tiebreak, *features), groups, key, tiebreak)
    return window_means(numbered, groups, features, window, interval)


def window_means(
    numbered: DataFrame, groups: Sequence[str], features: Sequence[str], window: int, interval: int
) -> DataFrame:
    """`rolling_means` of rows that already have their ``position``.

    The first positions of a group may be missing; only checkpoints whose whole
    window is there are then meaningful.
    """
    g = math.gcd(window, interval)
    blocks = numbered.withColumn("_block", F.floor((F.col("position") - 1) / g).cast("long") + 1)
    bsum = blocks.groupBy(*groups, "_block").agg(
        F.count("*").alias("_n"),
        F.max("position").alias("_last"),
        *[F.sum(f).alias(f"_s{i}") for i, f in enumerate(features)],
    )
    totals = bsum.groupBy(*groups).agg(F.max("_last").alias("_total"))
    # One row per group; adaptive execution broadcasts it from its measured size.
    bsum = bsum.join(totals, groups)
    # Block b covers positions ((b-1)g, bg]; it lies in the window of checkpoint j·I
    # when bg ≤ j·I and (b-1)g ≥ j·I − W.
    lo = F.ceil(F.col("_block") * g / F.lit(interval)).cast("long")
    hi = F.floor(((F.col("_block") - 1) * g + window) / F.lit(interval)).cast("long")
    fanned = (
        bsum.withColumn("_lo", lo)
        .withColumn("_hi", F.least(hi, F.floor(F.col("_total") / F.lit(interval)).cast("long")))
        .filter(F.col("_lo") <= F.col("_hi"))
        .withColumn("_j", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
    )
    cp = fanned.groupBy(*groups, "_j").agg(
        F.sum("_n").alias("window_rows"), *[F.sum(f"_s{i}").alias(f"_s{i}") for i in range(len(features))]
    )
    rows_ = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), (F.col(f"_s{i}") / F.col("window_rows")).alias("current_mean"))
            for i, f in enumerate(features)
        ]
    )
    return cp.select(
        *groups,
        (F.col("_j") * interval).cast("long").alias("checkpoint"),
        F.col("window_rows").cast("int").alias("window_rows"),
        F.explode(rows_).alias("_r"),
    ).select(*groups, "checkpoint", "window_rows", "_r.feature", "_r.current_mean")


def single_row_baseline(spark: SparkSession, job_id: str | None, baselines: DataFrame) -> DataFrame:
    if job_id is None:
        return spark.createDataFrame([], "job_id string, feature string, reference_mean double, reference_std double")
    return job_baseline(baselines.filter(F.col("job_id") == job_id))
