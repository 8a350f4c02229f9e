"""Named jobs of model building: splits, scaling, weights, fits, selection,
promotion, bundles and the full retraining job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.functions.scoring import LogisticTerms
from kestrel.operators import bundle, candidates, curves, drift, explanations, models, selection, split, thresholds, training, validation
from kestrel.operators.fingerprint import snapshot_fingerprints
from kestrel.plans.data_jobs import backfill_snapshot
from kestrel.session import work_dir
from kestrel.sources.tables import Tables


def _trainable(t: Tables, snapshot: str | None = None) -> DataFrame:
    df = t.card_txns
    if snapshot is not None:
        df = df.filter(F.col("snapshot") == snapshot)
    return validation.trainable_rows(df)


def stratified_split(
    spark: SparkSession, folder: str, snapshot: str | None = None, seed: int = spec.SEED, out: str | None = None
) -> DataFrame:
    """Each trainable transaction's split; with `out`, the rows (features and label) are written
    partitioned by split and the assignment is read back from them."""
    rows = _trainable(Tables(spark, folder), snapshot)
    if out is not None:
        return _persisted_split(spark, rows, out, seed).select("txn_id", spec.LABEL, "split")
    return split.stratified_split(rows, seed=seed).select("txn_id", spec.LABEL, "split")


def split_sizes(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    return split.split_sizes(spark, _trainable(Tables(spark, folder), snapshot))


def scale_features(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    return training.scale_features(spark, _trainable(Tables(spark, folder), snapshot))


def class_weights(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    return training.class_weights(spark, _trainable(Tables(spark, folder), snapshot))


def fit_logistic(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    terms = training.fit_logistic(_trainable(Tables(spark, folder), snapshot))
    return training.terms_frame(spark, terms)


def _persisted_split(spark: SparkSession, rows: DataFrame, path: str, seed: int = spec.SEED) -> DataFrame:
    """Split, write partitioned by split (cutting the lineage), and read back."""
    split.write_splits(split.stratified_split(rows, seed=seed), path)
    return spark.read.parquet(path)


def fit_forest(
    spark: SparkSession,
    folder: str,
    snapshot: str | None = None,
    out: str | None = None,
    num_trees: int = 200,
    max_depth: int = 12,
) -> DataFrame:
    """Fit the forest on the train split, save it, and score the held-out rows with the saved model."""
    out = out or work_dir(spark, "fit_forest")
    parts = _persisted_split(spark, _trainable(Tables(spark, folder), snapshot), f"{out}/splits")
    model = training.fit_forest(parts.filter(F.col("split") == "train"), num_trees=num_trees, max_depth=max_depth)
    model.write().save(f"{out}/forest")
    loaded = training.PipelineModel.load(f"{out}/forest")
    held = parts.filter(F.col("split") != "train")
    return training.forest_probability(loaded, held, ["txn_id", spec.LABEL, "split"])


def alert_explanations(
    spark: SparkSession, folder: str, out: str | None = None, num_trees: int = 200, max_depth: int = 12
) -> DataFrame:
    """How much each feature raised or lowered the forest's score of each alert among the test rows.

    The forest is fitted and saved as `fit_forest` does, and its threshold tuned on the validation rows.
    """
    out = out or work_dir(spark, "explanations")
    fit_forest(spark, folder, out=out, num_trees=num_trees, max_depth=max_depth)
    parts, model = spark.read.parquet(f"{out}/splits"), training.PipelineModel.load(f"{out}/forest")
    known = training.forest_probability(model, parts.filter(F.col("split") == "validation"), [spec.LABEL]).cache()
    tuned = thresholds.choose_threshold(thresholds.threshold_sweep(known)).first()
    known.unpersist()
    if tuned is None:
        raise training.TrainingError("no validation rows to tune the threshold on")
    scored = training.forest_probability(model, parts.filter(F.col("split") == "test"), ["txn_id", *spec.FEATURES])
    alerts = scored.filter(F.col("fraud_probability") >= tuned["threshold"])
    return explanations.explain(alerts, explanations.forest_leaves(spark, f"{out}/forest"))


def select_candidate(spark: SparkSession, folder: str) -> DataFrame:
    return selection.select_candidate(Tables(spark, folder).model_runs).drop("_ended_at")


def champion_promotion(spark: SparkSession, folder: str, registry: str | None = None) -> DataFrame:
    """Version every job's winner and decide promotion.

    With `registry`, versions that it lacks are appended to it, if their bundle
    has been saved there.
    """
    winners = selection.select_candidate(Tables(spark, folder).model_runs)
    versions = selection.champion_promotion(winners)
    if registry is not None:
        saved = bundle.saved_versions(spark, registry).join(bundle.registered(spark, registry), "run_id", "left_anti")
        new = versions.drop("champion_version").join(saved, "run_id").withColumn("registered_at", F.current_timestamp())
        bundle.register(spark, registry, new.collect())
    return versions


def run_metric_log(spark: SparkSession, folder: str) -> DataFrame:
    return selection.run_metric_log(Tables(spark, folder).model_runs)


def model_bundle_roundtrip(spark: SparkSession, folder: str, run_id: str | None = None, out: str | None = None) -> DataFrame:
    """Save a stored run as a bundle, load it back by version and score every transaction with it."""
    t = Tables(spark, folder)
    run_id = run_id or models.default_logistic_run(t.model_runs, t.model_terms)
    info = models.run_info(t.model_runs, run_id)
    terms = models.load_terms(t.model_terms, run_id)
    out = out or work_dir(spark, "bundles")
    bundle.save_bundle(
        spark,
        out,
        version=run_id,
        model_type=info["candidate"],
        threshold=info["threshold"],
        job_id=info["job_id"],
        run_id=run_id,
        trained_at=info["ended_at"],
        terms=terms,
    )
    loaded = bundle.load_bundle(spark, out, run_id)
    return loaded.score(t.card_txns.dropDuplicates(["txn_id"]))


def _retrain(
    spark: SparkSession,
    raw: DataFrame,
    out: str,
    name: str,
    competitors: DataFrame | None = None,
    options: Sequence[candidates.Candidate] | None = None,
    seed: int = spec.SEED,
    min_recall: float = spec.MIN_RECALL,
    min_precision: float = spec.MIN_PRECISION,
    now: datetime | None = None,
) -> tuple[list[candidates.Trial], dict]:
    """One retraining run over the raw rows; returns the trials and the report.

    The winner gets the next version in the registry under `out` and is promoted if it
    passes the gates and is at least as good as every version promoted before, there and
    among `competitors` (version, val_pr_auc, promoted). See `retrain_champion` for what is written.
    """
    now = now or datetime.now(timezone.utc).replace(tzinfo=None)
    job_id = f"retrain-{now.strftime('%Y%m%dT%H%M%S%f')}"
    checks = {r["check"]: r["count"] for r in validation.validate_dataset(spark, raw, report_only=True).collect()}
    for check in ("missing_columns", "non_numeric"):
        if checks[check]:
            raise validation.DatasetValidationError(check, checks[check])
    rows, rejected = validation.quarantine(raw)
    training._check_classes(training.class_counts(rows))
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantined/job={job_id}")
    parts = _persisted_split(spark, rows, f"{out}/splits/job={job_id}", seed)
    # The stored rows are the same and need no more checks.
    stored = parts.select(*rows.columns).withColumn("snapshot", F.lit(name))
    fingerprint = snapshot_fingerprints(stored).select("fingerprint").first()[0]

    options = options or [candidates.logistic_regression(), candidates.random_forest(seed=seed)]
    gates = {"min_recall": min_recall, "min_precision": min_precision}
    trials = [candidates.try_candidate(c, i, parts, **gates) for i, c in enumerate(options, start=1)]
    runs = candidates.run_records(spark, trials, job_id, name, now)
    runs.write.mode("append").parquet(f"{out}/runs")
    winner = selection.select_candidate(runs, **gates).first()
    if winner is None or winner["winner_candidate"] is None:
        raise training.TrainingError("no candidate was selected")
    best = next(t for t in trials if t.candidate.name == winner["winner_candidate"])
    _save_trial(spark, out, best, job_id, now, fingerprint)

    # Register after the bundle is saved.
    columns = "version", "val_pr_auc", "promoted"
    earlier = bundle.registered(spark, out).select(*columns)
    earlier = earlier if competitors is None else earlier.union(competitors.select(*columns))
    highest, champion = earlier.agg(F.max("version"), F.max(F.when(F.col("promoted"), F.col("val_pr_auc")))).first()
    version, score = (highest or 0) + 1, winner["val_pr_auc"]
    promoted = bool(winner["eligible"]) and score is not None and (champion is None or score >= champion)
    bundle.register(spark, out, [(version, winner["winner_run_id"], job_id, score, bool(winner["eligible"]), promoted, now)])
    drift.write_baseline(drift.baseline_stats(parts.filter(F.col("split") == "train")), job_id, f"{out}/baselines")
    if spark.read.parquet(f"{out}/baselines").filter(F.col("job_id") == job_id).isEmpty():
        raise training.TrainingError("no drift baseline was written")
    report = {
        "job_id": job_id, "winner": best.candidate.name, "winner_run_id": winner["winner_run_id"], "reason": winner["reason"],
        "eligible": bool(winner["eligible"]), "version": version, "promoted": promoted, "fingerprint": fingerprint,
        "trained_at": now, "checks": checks,
    }
    spark.createDataFrame(
        [tuple(report.values())],
        "job_id string, winner string, winner_run_id string, reason string, eligible boolean, version int, "
        "promoted boolean, fingerprint string, trained_at timestamp, checks map<string,bigint>",
    ).write.mode("append").parquet(f"{out}/report")
    return trials, report | {"val_pr_auc": score}


def _save_trial(spark: SparkSession, out: str, trial: candidates.Trial, job_id: str, now: datetime, fingerprint: str | None) -> str:
    """Save a trial's model as a bundle; returns its version name."""
    run_id = f"{job_id}-{trial.candidate.name}"
    logistic = isinstance(trial.model, LogisticTerms)
    bundle.save_bundle(
        spark, out, version=run_id, model_type=trial.candidate.name, threshold=trial.threshold, job_id=job_id, run_id=run_id,
        trained_at=now, fingerprint=fingerprint, terms=trial.model if logistic else None, pipeline=None if logistic else trial.model,
    )
    return run_id


def retrain_champion(
    spark: SparkSession,
    folder: str,
    snapshot: str | None = None,
    out: str | None = None,
    seed: int = spec.SEED,
    min_recall: float = spec.MIN_RECALL,
    min_precision: float = spec.MIN_PRECISION,
    num_trees: int = 200,
    max_depth: int = 12,
    now: datetime | None = None,
    uploads: str | None = None,
) -> DataFrame:
    """Validate, split, fit both candidates, tune, evaluate, select, register, promote, refresh the baseline.

    The snapshot defaults to the backfill extract. With `uploads`, a folder that
    `upload_to_snapshot` wrote, it is one of the snapshots there.
    Writes under `out`: quarantined/ (faulty rows with their reason), splits/
    (partitioned by split), runs/ (a record per candidate), bundles/ (the winner),
    registry/, baselines/ and report/. The winner competes with the stored runs and
    with what earlier retraining left in the registry.
    Returns one row per (candidate, split) of validation and test metrics.
    """
    t = Tables(spark, folder)
    txns = t.card_txns if uploads is None else Tables(spark, uploads).card_txns
    snapshot = snapshot or backfill_snapshot(txns)
    out = out or work_dir(spark, "retrain")
    trials, report = _retrain(
        spark, txns.filter(F.col("snapshot") == snapshot), out, snapshot,
        competitors=selection.champion_promotion(selection.select_candidate(t.model_runs)),
        options=[candidates.logistic_regression(), candidates.random_forest(num_trees, max_depth, seed)],
        seed=seed, min_recall=min_recall, min_precision=min_precision, now=now,
    )
    rows = []
    for trial in trials:
        for part in ("validation", "test"):
            found = trial.metrics.get(part, {})
            rows.append(
                (trial.candidate.name, part, found.get("rows", 0), found.get("positives", 0), trial.threshold)
                + tuple(found.get(k) for k in (*thresholds.METRIC_COLUMNS, "roc_auc", "pr_auc"))
                + (trial.passes(min_recall, min_precision), trial.candidate.name == report["winner"])
            )
    return spark.createDataFrame(
        rows,
        "candidate string, split string, rows bigint, positives bigint, threshold double, tn bigint, fp bigint, "
        "fn bigint, tp bigint, precision double, recall double, f1 double, roc_auc double, pr_auc double, "
        "eligible boolean, selected boolean",
    )


def scheduled_retraining(
    spark: SparkSession,
    folder: str,
    cutoffs: Sequence[float | None] = (15 * 86_400, None),
    registry: str | None = None,
    options: Sequence[candidates.Candidate] | None = None,
) -> DataFrame:
    """Retrain once per cutoff on all rows with an earlier `Time`, in one registry that lasts.

    A cutoff of None takes all rows. Each run does what `retrain_champion` does and writes the
    same tables under `registry` (a new folder by default); a later call with the same folder
    goes on with its versions and its champion. A run whose splits would lack a class
    registers nothing. Returns one row per run.
    """
    txns, registry = Tables(spark, folder).card_txns, registry or work_dir(spark, "registry")
    out = []
    for number, cutoff in enumerate(cutoffs, start=1):
        raw = txns if cutoff is None else txns.filter(F.col("Time") < cutoff)
        counts = training.class_counts(validation.trainable_rows(raw))
        rows, positives = sum(counts.values()), counts.get(1, 0)
        made = (None, None, None, None, False)
        if all(0 < fraud < size for size, fraud in split.split_plan(rows, positives).values()):
            _, report = _retrain(spark, raw, registry, "all" if cutoff is None else f"Time < {cutoff}", options=options)
            made = tuple(report[k] for k in ("version", "winner", "val_pr_auc", "eligible", "promoted"))
        champion = bundle.registered(spark, registry).filter("promoted").agg(F.max("version")).first()[0]
        out.append((number, rows, positives, *made, champion))
    return spark.createDataFrame(
        out,
        "run int, rows bigint, positives bigint, version int, candidate string, val_pr_auc double, eligible boolean, "
        "promoted boolean, champion_version int",
    )


def candidate_search(
    spark: SparkSession,
    folder: str,
    options: Sequence[candidates.Candidate] | None = None,
    out: str | None = None,
    min_recall: float = spec.MIN_RECALL,
    min_precision: float = spec.MIN_PRECISION,
) -> DataFrame:
    """Fit several classifiers on the same rows, rank them on validation, and test only the best.

    Ranks follow `select_candidate`: passing ones first, then PR-AUC, F1, recall and the
    order given. Writes under `out`: splits/, runs/ (a record per candidate) and bundles/
    (the best, which scores the same when it is loaded again).
    """
    options = options or [candidates.logistic_regression(), candidates.random_forest(), candidates.boosted_trees()]
    if len({c.name for c in options}) < len(options):
        raise ValueError("candidates need different names")
    out, now = out or work_dir(spark, "candidate-search"), datetime.now(timezone.utc).replace(tzinfo=None)
    job_id = f"search-{now.strftime('%Y%m%dT%H%M%S%f')}"
    parts = _persisted_split(spark, _trainable(Tables(spark, folder)), f"{out}/splits/job={job_id}")
    gates = {"min_recall": min_recall, "min_precision": min_precision}
    trials = [candidates.try_candidate(c, i, parts, ["validation"], **gates) for i, c in enumerate(options, start=1)]

    def standing(trial: candidates.Trial) -> tuple:
        found = trial.metrics["validation"]
        values = [-1.0 if found[m] is None else found[m] for m in ("pr_auc", "f1", "recall")]
        return not trial.passes(**gates), *[-v for v in values], trial.order

    ranked = sorted(trials, key=standing)
    best = ranked[0]
    held = candidates.score_with(best.model, parts.filter(F.col("split") == "test")).cache()
    best.metrics |= candidates.measured(held, best.threshold)
    held.unpersist()
    candidates.run_records(spark, trials, job_id, "all", now).write.mode("append").parquet(f"{out}/runs")
    _save_trial(spark, out, best, job_id, now, None)
    rows = []
    for trial in trials:
        found, test = trial.metrics["validation"], trial.metrics.get("test", {})
        rows.append(
            (trial.candidate.name, trial.order, trial.threshold)
            + tuple(found[m] for m in ("precision", "recall", "f1", "roc_auc", "pr_auc"))
            + (trial.passes(**gates), ranked.index(trial) + 1, trial is best)
            + tuple(test.get(m) for m in ("precision", "recall", "pr_auc"))
        )
    return spark.createDataFrame(
        rows,
        "candidate string, candidate_order int, threshold double, precision double, recall double, f1 double, roc_auc double, "
        "pr_auc double, passes boolean, rank int, selected boolean, test_precision double, test_recall double, test_pr_auc double",
    )


def retraining_backtest(
    spark: SparkSession,
    folder: str,
    days: int = 7,
    options: Sequence[candidates.Candidate] | None = None,
    out: str | None = None,
) -> DataFrame:
    """How a model ages: refit as of each period of `days` days and tested on every later one.

    For each period that can tune, the candidates are fitted on all earlier periods, and thresholds
    and winner are chosen on the period itself; later rows have no part in it. The rows are
    stored under `out` by period, so that a fit or a test reads only its own periods.
    Returns one row per tuned and tested period; `age` is the distance between them.
    """
    out = out or work_dir(spark, "backtest")
    period = F.floor(F.col("Time") / (86_400 * days)).cast("long")
    valid = _trainable(Tables(spark, folder)).select("txn_id", *spec.FEATURES, spec.LABEL, period.alias("period"))
    valid.write.partitionBy("period").parquet(f"{out}/rows")
    rows = spark.read.schema(valid.schema).parquet(f"{out}/rows")
    counts = rows.groupBy("period").agg(F.count("*").alias("rows"), F.sum(spec.LABEL).alias("positives")).orderBy("period").collect()
    options = options or [candidates.logistic_regression(), candidates.random_forest()]

    tested, train_rows, train_positives = [], 0, 0
    for place, current in enumerate(counts):
        number = current["period"]
        both = all(0 < fraud < size for size, fraud in ((train_rows, train_positives), (current["rows"], current["positives"])))
        # The last period has no later one to test on.
        if both and place + 1 < len(counts):
            part = F.when(F.col("period") < number, "train").otherwise("validation")
            parts = rows.filter(F.col("period") <= number).withColumn("split", part)
            trials = [candidates.try_candidate(c, i, parts, ["validation"]) for i, c in enumerate(options, start=1)]
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            runs = candidates.run_records(spark, trials, f"as-of-{number}", "all", now)
            name = selection.select_candidate(runs).first()["winner_candidate"]
            best = next(t for t in trials if t.candidate.name == name)
            later = candidates.score_with(best.model, rows.filter(F.col("period") > number), ["period", spec.LABEL]).cache()
            ranking = {r["period"]: r["average_precision"] for r in curves.ranking_metrics(later, ["period"]).collect()}
            for cells in thresholds.confusion_metrics(later, best.threshold, ["period"]).collect():
                found, positives = [cells[m] for m in thresholds.METRIC_COLUMNS], cells["fn"] + cells["tp"]
                tested.append(
                    (number, cells["period"], cells["period"] - number, train_rows, train_positives, cells["tn"] + cells["fp"] + positives,
                     positives, name, best.threshold, *found, ranking[cells["period"]])
                )
            later.unpersist()
        train_rows, train_positives = train_rows + current["rows"], train_positives + current["positives"]
    return spark.createDataFrame(
        tested,
        "tuned_period bigint, period bigint, age bigint, train_rows bigint, train_positives bigint, rows bigint, positives bigint, "
        "candidate string, threshold double, tn bigint, fp bigint, fn bigint, tp bigint, precision double, recall double, f1 double, "
        "average_precision double",
    )
