"""Choosing among candidate models and promoting champions.

These operate on the run registry (one row per fitted candidate), which grows
by two rows per retraining job; the windows below are over that registry, not
over data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel import spec

METRICS = ["precision", "recall", "f1", "roc_auc", "pr_auc"]


def gate(recall: Column, precision: Column, min_recall: float = spec.MIN_RECALL, min_precision: float = spec.MIN_PRECISION) -> Column:
    """Inclusive recall and precision gates; null metrics never pass."""
    return F.coalesce((recall >= min_recall) & (precision >= min_precision), F.lit(False))


def select_candidate(
    runs: DataFrame,
    group: str = "job_id",
    min_recall: float = spec.MIN_RECALL,
    min_precision: float = spec.MIN_PRECISION,
) -> DataFrame:
    """The winning run of each job, its reason and whether it passes the gates.

    Pool: the passing candidates, or all when none passes. Order: validation
    PR-AUC, F1, recall (nulls lowest); full ties go to the first declared candidate.
    """
    passes = gate(F.col("val_recall"), F.col("val_precision"), min_recall, min_precision)
    x = runs.withColumn("_passes", passes)
    x = x.withColumn("_any", F.max("_passes").over(Window.partitionBy(group)))
    pool = x.filter(F.col("_passes") | ~F.col("_any"))
    order = Window.partitionBy(group).orderBy(
        F.col("val_pr_auc").desc_nulls_last(),
        F.col("val_f1").desc_nulls_last(),
        F.col("val_recall").desc_nulls_last(),
        F.col("candidate_order").asc(),
        F.col("run_id").asc(),
    )
    best = pool.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") == 1)
    return best.select(
        group,
        F.col("run_id").alias("winner_run_id"),
        F.col("candidate").alias("winner_candidate"),
        F.when(F.col("_any"), F.lit("passed_gates")).otherwise(F.lit("none_passed")).alias("reason"),
        F.col("_passes").alias("eligible"),
        "val_pr_auc",
        F.col("ended_at").alias("_ended_at"),
    )


def champion_promotion(winners: DataFrame) -> DataFrame:
    """Version each job's winner in order of its end time (job_id breaks ties) and decide promotion.

    A version is promoted when eligible and its PR-AUC is at least the champion's
    (the best earlier promoted PR-AUC, or −1). The best earlier promoted PR-AUC
    equals the best earlier *eligible* PR-AUC, which a running max gives directly.
    """
    order = Window.orderBy(F.col("_ended_at").asc(), F.col("job_id").asc())
    v = winners.withColumn("version", F.row_number().over(order).cast("int"))
    before = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    champ = F.coalesce(F.max(F.when(F.col("eligible"), F.col("val_pr_auc"))).over(before), F.lit(-1.0))
    v = v.withColumn("promoted", F.coalesce(F.col("eligible") & (F.col("val_pr_auc") >= champ), F.lit(False)))
    v = v.withColumn("champion_version", F.max(F.when(F.col("promoted"), F.col("version"))).over(upto).cast("int"))
    return v.select(
        "version",
        "job_id",
        F.col("winner_run_id").alias("run_id"),
        "val_pr_auc",
        "eligible",
        "promoted",
        "champion_version",
    )


def run_metric_log(runs: DataFrame) -> DataFrame:
    """Run tracking in long form: threshold, then validation_ and test_ metrics, nulls kept."""
    entries = [F.struct(F.lit("threshold").alias("metric"), F.col("threshold").cast("double").alias("value"))]
    for prefix, col_prefix in (("validation_", "val_"), ("test_", "test_")):
        entries += [
            F.struct(F.lit(prefix + m).alias("metric"), F.col(col_prefix + m).cast("double").alias("value"))
            for m in METRICS
        ]
    return runs.select("run_id", "job_id", F.col("candidate").alias("model_type"), F.explode(F.array(*entries)).alias("_m")).select(
        "run_id", "job_id", "model_type", "_m.metric", "_m.value"
    )
