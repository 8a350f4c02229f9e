"""Stored models: logistic terms, model tables, batch scoring and serving metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.functions.scoring import (
    INTERCEPT_COL,
    LogisticTerms,
    alert,
    center_col,
    scale_col,
    weight_col,
)
from kestrel.operators.joins import checked_broadcast
from kestrel.operators.selection import gate

# Marks the rows of a model table (a run whose terms exist), whatever the terms hold.
HAS_TERMS = "_has_terms"


class ModelError(ValueError):
    """A requested model does not exist or cannot score."""


def default_logistic_run(runs: DataFrame, terms: DataFrame) -> str:
    """The logistic_regression run with model terms and the latest start (run_id breaks ties)."""
    with_terms = terms.select("run_id").distinct()
    row = (
        runs.filter(F.col("candidate") == spec.LOGISTIC)
        .join(with_terms, "run_id", "left_semi")
        .orderBy(F.col("started_at").desc(), F.col("run_id").desc())
        .select("run_id")
        .first()
    )
    if row is None:
        raise ModelError("no logistic_regression run has model terms")
    return row["run_id"]


def usable_runs(runs: DataFrame, terms: DataFrame, features: Sequence[str] = spec.FEATURES) -> DataFrame:
    """Logistic runs that can score: a threshold, an intercept, and center and scale of every feature."""
    whole = terms.groupBy("run_id").agg(
        F.max((F.col("term") == "intercept") & F.col("weight").isNotNull()).alias("_intercept"),
        F.count_if(F.col("term").isin(*features) & F.col("weight").isNotNull() & F.col("center").isNotNull() & F.col("scale").isNotNull()).alias("_n"),
    )
    whole = whole.filter(F.col("_intercept") & (F.col("_n") == len(features)))
    return runs.filter((F.col("candidate") == spec.LOGISTIC) & F.col("threshold").isNotNull()).join(whole, "run_id", "left_semi")


def champion_run(usable: DataFrame, but: str | None = None) -> dict | None:
    """Of the runs that pass the gates, the one with the highest validation PR-AUC (ties: the latest); never `but`."""
    passing = usable.filter(gate(F.col("val_recall"), F.col("val_precision")))
    if but is not None:
        passing = passing.filter(F.col("run_id") != but)
    row = passing.orderBy(F.desc_nulls_last("val_pr_auc"), F.desc("ended_at"), F.desc("run_id")).first()
    return None if row is None else row.asDict()


def run_info(runs: DataFrame, run_id: str) -> dict:
    row = runs.filter(F.col("run_id") == run_id).first()
    if row is None:
        raise ModelError(f"unknown run {run_id!r}")
    return row.asDict()


def load_terms(terms: DataFrame, run_id: str, features: Sequence[str] = spec.FEATURES) -> LogisticTerms:
    """One run's terms as constants: the intercept and one term for each of `features`."""
    own = terms.filter(F.col("run_id") == run_id)
    rows = own.filter(F.col("term").isin("intercept", *features)).select("term", "center", "scale", "weight").distinct().collect()
    if not rows and own.isEmpty():
        raise ModelError(f"run {run_id!r} has no model terms")
    by_term = {r["term"]: r for r in rows}
    missing = [f for f in ["intercept", *features] if f not in by_term]
    if missing:
        raise ModelError(f"run {run_id!r} lacks terms {missing}")
    return LogisticTerms(
        intercept=by_term["intercept"]["weight"],
        center={f: by_term[f]["center"] for f in features},
        scale={f: by_term[f]["scale"] for f in features},
        weight={f: by_term[f]["weight"] for f in features},
    )


def model_table(runs: DataFrame, terms: DataFrame, features: Sequence[str] = spec.FEATURES) -> DataFrame:
    """One row per run that has model terms: run metadata and every term as a column."""
    aggs = [F.max(F.when(F.col("term") == "intercept", F.col("weight"))).alias(INTERCEPT_COL)]
    for f in features:
        hit = F.col("term") == f
        aggs += [
            F.max(F.when(hit, F.col("weight"))).alias(weight_col(f)),
            F.max(F.when(hit, F.col("center"))).alias(center_col(f)),
            F.max(F.when(hit, F.col("scale"))).alias(scale_col(f)),
        ]
    wide = terms.groupBy("run_id").agg(*aggs).withColumn(HAS_TERMS, F.lit(True))
    meta = runs.select("run_id", "job_id", "candidate", "threshold")
    # Every run with terms can score; its registry row supplies threshold and lineage.
    return wide.join(meta, "run_id", "left")


def models_for_join(runs: DataFrame, terms: DataFrame, features: Sequence[str] = spec.FEATURES) -> DataFrame:
    """The model table, broadcast when its size (one row per run) is within bounds."""
    return checked_broadcast(model_table(runs, terms, features))


def score_batch(
    txns: DataFrame,
    model: LogisticTerms,
    run: dict,
    key: str = "txn_id",
    features: Sequence[str] = spec.FEATURES,
) -> DataFrame:
    """Score each distinct key with one model and apply the run's threshold."""
    threshold = run.get("threshold")
    # Repeated keys are equal rows: scoring first leaves two columns to shuffle instead of all features.
    scored = txns.select(key, model.probability(features).alias("fraud_probability")).dropDuplicates([key])
    return scored.select(
        key,
        "fraud_probability",
        alert(F.col("fraud_probability"), threshold).alias("predicted_class"),
        F.lit(threshold).cast("double").alias("threshold"),
        F.lit(run["run_id"]).alias("model_version"),
        F.lit(run.get("candidate")).alias("model_type"),
    )


def model_info(runs: DataFrame, terms: DataFrame) -> DataFrame:
    """Serving metadata of every run: type, threshold, feature count, lineage, training time."""
    counts = (
        terms.filter(F.col("term") != "intercept").groupBy("run_id").agg(F.count("*").cast("int").alias("feature_count"))
    )
    out = runs.join(counts, "run_id", "left")
    return out.select(
        "run_id",
        F.col("candidate").alias("model_type"),
        "threshold",
        "feature_count",
        F.coalesce((F.col("feature_count") == len(spec.FEATURES)) & F.col("threshold").isNotNull(), F.lit(False)).alias(
            "servable"
        ),
        "job_id",
        "snapshot",
        F.col("ended_at").alias("trained_at"),
    )
