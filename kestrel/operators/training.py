"""Feature scaling, class weights and the two candidate models.

* ``scale_features``: Time and Amount centred on their mean and scaled by the
  population deviation (1 when that is 0); V1..V28 pass through.
* ``class_weights``: balanced weights n / (2 × class rows).
* ``fit_logistic``: weighted L2 logistic regression, which minimises
  Σ wᵢ·loss + ½‖β‖² (intercept free) by Newton's method.
* ``fit_forest``: class-weighted random forest (200 trees, depth 12, 5
  features tried per split, seeded), grown by ``forest`` and returned as an MLlib model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel import spec
from kestrel.functions.scoring import LogisticTerms
from kestrel.operators import forest, newton
from kestrel.session import work_dir

SCALED = ["Time", "Amount"]
VECTOR = "_features"
WEIGHT = "_weight"


class TrainingError(ValueError):
    """The rows cannot train a model (for example, a class is missing)."""


def scaling(rows: DataFrame, features: Sequence[str] = spec.FEATURES, scaled: Sequence[str] = SCALED) -> dict[str, tuple[float, float]]:
    """{feature: (center, scale)}; statistics of the scaled features come from one aggregate."""
    aggs = []
    for f in scaled:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    r = rows.agg(*aggs).first()
    out = {}
    for f in features:
        if f in scaled:
            m, s = r[f"m_{f}"], r[f"s_{f}"]
            out[f] = (float(m) if m is not None else 0.0, float(s) if s not in (None, 0.0) else 1.0)
        else:
            out[f] = (0.0, 1.0)
    return out


def scale_features(spark: SparkSession, rows: DataFrame, features: Sequence[str] = spec.FEATURES) -> DataFrame:
    sc = scaling(rows, features)
    data = [(i + 1, f, sc[f][0], sc[f][1]) for i, f in enumerate(features)]
    return spark.createDataFrame(data, "position int, feature string, center double, scale double")


def class_counts(rows: DataFrame, label: str = spec.LABEL) -> dict[int, int]:
    return {int(r[label]): int(r["rows"]) for r in rows.groupBy(label).agg(F.count("*").alias("rows")).collect()}


def balanced_weights(counts: dict[int, int]) -> dict[int, float]:
    n = sum(counts.values())
    return {c: n / (2.0 * k) for c, k in counts.items() if k > 0}


def class_weights(spark: SparkSession, rows: DataFrame, label: str = spec.LABEL) -> DataFrame:
    counts = class_counts(rows, label)
    w = balanced_weights(counts)
    data = [(c, counts[c], w[c]) for c in sorted(w)]
    return spark.createDataFrame(data, f"{label} int, rows bigint, weight double")


def _weighted(rows: DataFrame, weights: dict[int, float], label: str) -> DataFrame:
    w = F.when(F.col(label) == 1, F.lit(weights.get(1, 0.0))).otherwise(F.lit(weights.get(0, 0.0)))
    return rows.withColumn(WEIGHT, w).withColumn("_label", F.col(label).cast("double"))


def _check_classes(counts: dict[int, int]) -> None:
    if counts.get(0, 0) == 0 or counts.get(1, 0) == 0:
        raise TrainingError("both classes must be present to train")


def fit_logistic(rows: DataFrame, features: Sequence[str] = spec.FEATURES, label: str = spec.LABEL) -> LogisticTerms:
    """Fit the weighted L2 logistic regression and return its terms (centers, scales, weights)."""
    counts = class_counts(rows, label)
    _check_classes(counts)
    sc, width = scaling(rows, features), len(features)
    cols = [((F.col(f) - F.lit(sc[f][0])) / F.lit(sc[f][1])).alias(f) for f in features]
    # One pass over the rows for each step: keep them in memory.
    x = _weighted(rows, balanced_weights(counts), label).select(*cols, "_label", WEIGHT).cache()

    def design(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = np.column_stack([np.asarray(column) for column in batch.columns])
        return values[:, :width], values[:, width], values[:, width + 1]

    weights = newton.fit_logistic(x, design, width, np.diag([1.0] * width + [0.0]))
    x.unpersist()
    return LogisticTerms(
        intercept=float(weights[width]),
        center={f: sc[f][0] for f in features},
        scale={f: sc[f][1] for f in features},
        weight={f: float(weights[i]) for i, f in enumerate(features)},
    )


def terms_frame(spark: SparkSession, terms: LogisticTerms, features: Sequence[str] = spec.FEATURES) -> DataFrame:
    return spark.createDataFrame(terms.rows(features), "term string, center double, scale double, weight double")


def fit_classifier(
    rows: DataFrame, estimator, features: Sequence[str] = spec.FEATURES, label: str = spec.LABEL
) -> PipelineModel:
    """Fit an MLlib classifier on unscaled features with balanced class weights; returns a pipeline model.

    The estimator's feature, label and weight columns are set here.
    """
    counts = class_counts(rows, label)
    _check_classes(counts)
    x = _weighted(rows, balanced_weights(counts), label).select(*features, WEIGHT, "_label").cache()
    estimator = estimator.setFeaturesCol(VECTOR).setLabelCol("_label").setWeightCol(WEIGHT)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol=VECTOR), estimator]).fit(x)
    x.unpersist()
    return model


def fit_forest(
    rows: DataFrame,
    features: Sequence[str] = spec.FEATURES,
    label: str = spec.LABEL,
    num_trees: int = 200,
    max_depth: int = 12,
    features_per_split: str = "5",
    seed: int = spec.SEED,
) -> PipelineModel:
    """Fit the class-weighted random forest; returns a pipeline with MLlib's forest model."""
    counts = class_counts(rows, label)
    _check_classes(counts)
    weights, tries = balanced_weights(counts), _tries(features_per_split, len(features))
    nodes = forest.grow(rows, features, label, counts, weights, num_trees, max_depth, tries, seed)
    estimator = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy=features_per_split, seed=seed, cacheNodeIds=True, checkpointInterval=-1
    )
    return _forest_model(rows.sparkSession, nodes, weights, estimator, features)


def _tries(features_per_split: str, width: int) -> int:
    """Features tried per split: a number, a share, or one of MLlib's names for them."""
    named = {"all": width, "auto": width**0.5, "sqrt": width**0.5, "log2": max(1, math.log2(width)), "onethird": width / 3}
    if features_per_split in named:
        return math.ceil(named[features_per_split])
    return min(width, int(features_per_split)) if features_per_split.isdigit() else math.ceil(float(features_per_split) * width)


def _forest_model(
    spark: SparkSession, nodes: pa.Table, weights: dict[int, float], estimator: RandomForestClassifier, features: Sequence[str]
) -> PipelineModel:
    """The trees as an MLlib model: a forest of two rows is saved, gets these nodes for its own, and is loaded."""
    estimator = estimator.setFeaturesCol(VECTOR).setLabelCol("_label").setWeightCol(WEIGHT)
    columns = ", ".join(f"`{f}` double" for f in [*features, "_label", WEIGHT])
    two = spark.createDataFrame([(x,) * (len(features) + 1) + (1.0,) for x in (0.0, 1.0)], columns).coalesce(1)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol=VECTOR), estimator]).fit(two)
    path = work_dir(spark, "forest")
    model.write().save(path)
    negative, positive = F.col("negatives") * F.lit(weights[0]), F.col("positives") * F.lit(weights[1])
    share, inner = positive / (negative + positive), F.col("left") >= 0
    split = F.struct(
        F.col("feature").alias("featureIndex"),
        F.when(inner, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    node = F.struct(
        "id", (share > 0.5).cast("double").alias("prediction"), (2 * share * (1 - share)).alias("impurity"),
        F.array(negative, positive).alias("impurityStats"), (F.col("negatives") + F.col("positives")).alias("rawCount"), "gain",
        F.col("left").alias("leftChild"), F.col("right").alias("rightChild"), split.alias("split"),
    )
    # A reader takes the nodes of a tree in the order of the file.
    table = spark.createDataFrame(nodes.sort_by([("tree", "ascending"), ("id", "ascending")])).coalesce(1).select(F.col("tree").alias("treeID"), node.alias("nodeData"))
    table.write.mode("overwrite").parquet(f"{path}/stages/1_{model.stages[1].uid}/data")
    return PipelineModel.load(path)


def forest_probability(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rows with ``fraud_probability``, the model's estimate of the fraud share.

    A random forest scores a batch of rows tree by tree. Rows are scored before any later
    filter: filter them first. Missing features are an error.
    """
    if not isinstance(model.stages[-1], RandomForestClassificationModel):
        return model.transform(rows).select(*keep, vector_to_array(F.col("probability"))[1].alias("fraud_probability"))
    spark, features, kept = rows.sparkSession, model.stages[0].getInputCols(), list(keep)
    path = work_dir(spark, "scored-forest")
    model.write().save(path)
    trees = spark.sparkContext.broadcast(forest.Trees(forest.stored_nodes(spark, path).toArrow().to_pandas()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([column.to_numpy(zero_copy_only=False) for column in batch["_values"].flatten()])
            if np.isnan(values).any():
                raise ValueError("a row to be scored lacks a feature")
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(trees.value.scores(values))], [*kept, "fraud_probability"])

    values = F.struct(*[F.col(f).cast("double").alias(f) for f in features])
    given = rows.select(*kept, values.alias("_values"))
    return given.mapInArrow(score, T.StructType([*(given.schema[k] for k in kept), T.StructField("fraud_probability", T.DoubleType())]))
