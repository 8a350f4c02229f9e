"""Model bundles and the model registry, stored as tables in a folder.

A bundle is one folder per version holding a one-row metadata table (model
type, version, threshold, feature list, job, training time, data fingerprint)
and the model: logistic terms as a table, or a saved MLlib pipeline. The
registry is an append-only table of versions; a version row is appended only
after its bundle is saved. A saved version is never rewritten. Loading takes a version, or the champion (the
latest promoted version) when none is named.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.functions.scoring import LogisticTerms, alert
from kestrel.operators.training import forest_probability

META_SCHEMA = (
    "version string, model_type string, threshold double, features array<string>, "
    "job_id string, run_id string, trained_at timestamp, fingerprint string, kind string"
)
REGISTRY_SCHEMA = "version int, run_id string, job_id string, val_pr_auc double, eligible boolean, promoted boolean, registered_at timestamp"


@dataclass
class Bundle:
    metadata: dict
    terms: LogisticTerms | None = None
    pipeline: PipelineModel | None = None

    def score(self, rows: DataFrame, key: str = "txn_id") -> DataFrame:
        """Score rows with the bundle: probability, class at its threshold, version and type."""
        m = self.metadata
        if self.terms is not None:
            scored = rows.select(key, self.terms.probability(m["features"]).alias("fraud_probability"))
        else:
            scored = forest_probability(self.pipeline, rows, [key])
        return scored.select(
            key,
            "fraud_probability",
            alert(F.col("fraud_probability"), m["threshold"]).alias("predicted_class"),
            F.lit(m["threshold"]).cast("double").alias("threshold"),
            F.lit(m["version"]).alias("model_version"),
            F.lit(m["model_type"]).alias("model_type"),
        )


def _bundle_path(folder: str, version: str) -> str:
    return f"{folder.rstrip('/')}/bundles/version={version}"


def save_bundle(
    spark: SparkSession,
    folder: str,
    version: str,
    model_type: str,
    threshold: float | None,
    job_id: str | None,
    run_id: str | None,
    trained_at: datetime | None,
    fingerprint: str | None = None,
    terms: LogisticTerms | None = None,
    pipeline: PipelineModel | None = None,
    features: Sequence[str] = spec.FEATURES,
) -> str:
    if (terms is None) == (pipeline is None):
        raise ValueError("a bundle holds exactly one of terms or pipeline")
    path = _bundle_path(folder, version)
    kind = "terms" if terms is not None else "pipeline"
    th = None if threshold is None else float(threshold)
    meta = [(version, model_type, th, list(features), job_id, run_id, trained_at, fingerprint, kind)]
    if terms is not None:
        rows = terms.rows(features)
        spark.createDataFrame(rows, "term string, center double, scale double, weight double").write.mode(
            "errorifexists"
        ).parquet(f"{path}/terms")
    else:
        pipeline.write().save(f"{path}/model")
    # Metadata last: a bundle with metadata is complete.
    spark.createDataFrame(meta, META_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{path}/metadata")
    return path


def register(spark: SparkSession, folder: str, rows: list[tuple]) -> None:
    """Append version rows (see REGISTRY_SCHEMA) to the registry table."""
    spark.createDataFrame(rows, REGISTRY_SCHEMA).write.mode("append").parquet(f"{folder.rstrip('/')}/registry")


def read_if_any(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table in `path`, or an empty one if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def registered(spark: SparkSession, folder: str) -> DataFrame:
    """All version rows of the registry."""
    return read_if_any(spark, f"{folder.rstrip('/')}/registry", REGISTRY_SCHEMA)


def saved_versions(spark: SparkSession, folder: str) -> DataFrame:
    """run_id of every bundle in the folder that is complete."""
    return read_if_any(spark, f"{folder.rstrip('/')}/bundles/version=*/metadata", META_SCHEMA).select("run_id").distinct()


def champion_version(spark: SparkSession, folder: str) -> str:
    reg = spark.read.parquet(f"{folder.rstrip('/')}/registry")
    row = reg.filter(F.col("promoted")).orderBy(F.col("version").desc()).select("run_id", "version").first()
    if row is None:
        raise LookupError("the registry has no promoted version")
    return row["run_id"]


def load_bundle(spark: SparkSession, folder: str, version: str | None = None) -> Bundle:
    """Load a bundle by version, or the registry's champion when no version is named."""
    version = version or champion_version(spark, folder)
    path = _bundle_path(folder, version)
    meta = spark.read.parquet(f"{path}/metadata").first().asDict()
    if meta["kind"] == "terms":
        rows = spark.read.parquet(f"{path}/terms").collect()
        by = {r["term"]: r for r in rows}
        feats = meta["features"]
        terms = LogisticTerms(
            intercept=by["intercept"]["weight"],
            center={f: by[f]["center"] for f in feats},
            scale={f: by[f]["scale"] for f in feats},
            weight={f: by[f]["weight"] for f in feats},
        )
        return Bundle(meta, terms=terms)
    return Bundle(meta, pipeline=PipelineModel.load(f"{path}/model"))


def bundle_info(bundle: Bundle) -> dict:
    """The serving metadata of a loaded bundle."""
    m = dict(bundle.metadata)
    m["feature_count"] = len(m["features"])
    return m
