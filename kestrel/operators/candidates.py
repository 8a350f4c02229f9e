"""Candidate models: how each is fitted, tuned and measured, whatever its kind.

A candidate is a name, its settings and a function from training rows to a model,
which is either logistic terms or a fitted MLlib pipeline. `classifier` makes one of
any MLlib classifier that gives probabilities.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.functions.scoring import LogisticTerms
from kestrel.operators import curves, selection, thresholds, training

Model = LogisticTerms | PipelineModel


@dataclass(frozen=True)
class Candidate:
    name: str
    fit: Callable[[DataFrame], Model]
    settings: dict = field(default_factory=dict)


@dataclass
class Trial:
    """A fitted candidate with its tuned threshold and its metrics by split."""

    candidate: Candidate
    order: int
    model: Model
    threshold: float
    metrics: dict[str, dict]

    def passes(self, min_recall: float = spec.MIN_RECALL, min_precision: float = spec.MIN_PRECISION) -> bool:
        found = self.metrics.get("validation")
        return bool(found) and found["recall"] >= min_recall and found["precision"] >= min_precision


def logistic_regression() -> Candidate:
    return Candidate(spec.LOGISTIC, training.fit_logistic, spec.LOGISTIC_PARAMS)


def random_forest(num_trees: int = 200, max_depth: int = 12, seed: int = spec.SEED) -> Candidate:
    settings = {**spec.FOREST_PARAMS, "n_estimators": num_trees, "max_depth": max_depth}
    return Candidate(spec.FOREST, lambda rows: training.fit_forest(rows, num_trees=num_trees, max_depth=max_depth, seed=seed), settings)


def classifier(name: str, estimator) -> Candidate:
    """Any MLlib classifier with a probability column, on the raw features with balanced class weights."""
    settings = {p.name: v for p, v in estimator.extractParamMap().items() if isinstance(v, (bool, int, float, str))}
    return Candidate(name, lambda rows: training.fit_classifier(rows, estimator.copy()), settings)


def boosted_trees(rounds: int = 20, max_depth: int = 4, seed: int = spec.SEED) -> Candidate:
    return classifier("boosted_trees", GBTClassifier(maxIter=rounds, maxDepth=max_depth, stepSize=0.2, seed=seed))


def score_with(model: Model, rows: DataFrame, keep: Sequence[str] = ("txn_id", spec.LABEL, "split")) -> DataFrame:
    """`keep` and the model's ``fraud_probability``."""
    if isinstance(model, LogisticTerms):
        return rows.select(*keep, model.probability().alias("fraud_probability"))
    return training.forest_probability(model, rows, keep)


def measured(scored: DataFrame, threshold: float) -> dict[str, dict]:
    """Per split: rows, positives, confusion metrics at the threshold, ROC-AUC and average precision."""
    cells = thresholds.confusion_metrics(scored, threshold, groups=["split"]).collect()
    ranks = {r["split"]: r for r in curves.ranking_metrics(scored, ["split"]).collect()}
    out = {}
    for c in cells:
        r = ranks.get(c["split"])
        out[c["split"]] = {
            **{k: c[k] for k in thresholds.METRIC_COLUMNS},
            "rows": c["tn"] + c["fp"] + c["fn"] + c["tp"],
            "positives": c["fn"] + c["tp"],
            "roc_auc": None if r is None else r["roc_auc"],
            "pr_auc": None if r is None else r["average_precision"],
        }
    return out


def try_candidate(
    candidate: Candidate,
    order: int,
    parts: DataFrame,
    splits: Sequence[str] = ("validation", "test"),
    min_recall: float = spec.MIN_RECALL,
    min_precision: float = spec.MIN_PRECISION,
) -> Trial:
    """Fit on the train split, tune the threshold on validation, measure on `splits`; `parts` has a split column."""
    model = candidate.fit(parts.filter(F.col("split") == "train"))
    scored = score_with(model, parts.filter(F.col("split").isin(*splits))).cache()
    sweep = thresholds.threshold_sweep(scored.filter(F.col("split") == "validation"), min_recall=min_recall, min_precision=min_precision)
    threshold = float(thresholds.choose_threshold(sweep).first()["threshold"])
    trial = Trial(candidate, order, model, threshold, measured(scored, threshold))
    scored.unpersist()
    return trial


def run_records(spark: SparkSession, trials: Sequence[Trial], job_id: str, snapshot: str, started_at: datetime) -> DataFrame:
    """One row per trial for the table of runs: settings, threshold and metrics on both splits."""
    ended, rows = datetime.now(timezone.utc).replace(tzinfo=None), []
    for t in trials:
        names = [t.candidate.name, t.order, started_at, ended, snapshot, json.dumps(t.candidate.settings), t.threshold]
        found = [t.metrics.get(split, {}).get(m) for split in ("validation", "test") for m in selection.METRICS]
        rows.append((f"{job_id}-{t.candidate.name}", job_id, *names, *found))
    metrics = ", ".join(f"{split}_{m} double" for split in ("val", "test") for m in selection.METRICS)
    return spark.createDataFrame(
        rows,
        "run_id string, job_id string, candidate string, candidate_order int, started_at timestamp, ended_at timestamp, "
        f"snapshot string, params string, threshold double, {metrics}",
    )
