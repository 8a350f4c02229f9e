"""Why a forest gave a row its score: exact Shapley values of the features.

A leaf is a box. For each feature asked on its path it has an interval, and the share
of the training weight that goes the leaf's way where the feature is unknown. With some
features known, the leaf adds to the score its value, times 1 or 0 for each known feature
(inside the interval or not), times the share of each unknown one.

For such a product the average over all orders of getting to know the features is an
integral over the chance t that a feature is known. Its integrand is a polynomial in t of
lower degree than there are features in the box, so a few Gauss-Legendre points are exact.

Leaves share the steps of their paths. Each step is taken once for many rows: products grow
down the tree, and their sums over the leaves below a step come back up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.operators import forest

#: A step to a leaf: its tree, the steps above it (`parent`: the one before, `last`: the last that asked for the same feature, -1: none),
#: the interval and share of its feature so far, and the leaf's value if it ends there (else 0).
LEAF_SCHEMA = "tree int, step int, level int, parent int, last int, feature int, low double, high double, share double, value double"
LEAF_COLUMNS = [column.split()[0] for column in LEAF_SCHEMA.split(", ")]
#: Steps times rows that a task works on at a time; bounds its memory whatever the forest's size.
BLOCK = 50_000


def _tree_leaves(nodes: pd.DataFrame) -> pd.DataFrame:
    """The steps of one tree to leaves that can raise the score, level by level; a tree of one leaf has one step that asks nothing."""
    tree = {n.id: n for n in nodes.itertuples(index=False)}
    number, top = int(nodes["treeID"].iloc[0]), tree[0]
    if top.left < 0:
        found = [(number, 0, 0, -1, -1, 0, -np.inf, np.inf, 1.0, top.positive / top.weight)] if top.positive > 0 else []
        return pd.DataFrame(found, columns=LEAF_COLUMNS)
    steps, ahead, level = [], [(top, -1, {})], 0
    while ahead:
        below = []
        for node, parent, box in ahead:
            last, low, high, share = box.get(node.feature, (-1, -np.inf, np.inf, 1.0))
            left, right = tree[node.left], tree[node.right]
            both = left.weight + right.weight
            for child, ends in ((left, (low, min(high, node.threshold))), (right, (max(low, node.threshold), high))):
                if child.positive > 0:
                    step, part, leaf = len(steps), share * child.weight / both, child.left < 0
                    steps.append((number, step, level, parent, last, node.feature, *ends, part, child.positive / child.weight if leaf else 0.0))
                    if not leaf:
                        below.append((child, step, box | {node.feature: (step, *ends, part)}))
        ahead, level = below, level + 1
    return pd.DataFrame(steps, columns=LEAF_COLUMNS)


def forest_leaves(spark: SparkSession, path: str) -> DataFrame:
    """The steps to the leaves of a forest saved as the last stage of a pipeline at `path`; values add up to the fraud share."""
    nodes = forest.stored_nodes(spark, path)
    trees = nodes.agg(F.count_distinct("treeID")).first()[0]
    leaves = nodes.groupBy("treeID").applyInPandas(_tree_leaves, LEAF_SCHEMA)
    return leaves.withColumn("value", F.col("value") / trees)


class Paths:
    """The steps to one tree's leaves as arrays, in the order of their levels."""

    def __init__(self, steps: pd.DataFrame):
        steps = steps.sort_values("step")
        self.parent, self.last, self.feature = (steps[c].to_numpy(dtype=np.int32) for c in ("parent", "last", "feature"))
        self.low, self.high, self.share, self.value = (steps[c].to_numpy(dtype=float) for c in ("low", "high", "share", "value"))
        self.levels = np.flatnonzero(np.diff(steps["level"], prepend=-1, append=-1))

    def base(self) -> float:
        """The tree's part of the score when no feature is known."""
        product = np.ones(len(self.value) + 1)
        earlier = np.append(self.share, 1.0)[self.last]
        for start, end in pairwise(self.levels):
            product[start:end] = product[self.parent[start:end]] * self.share[start:end] / earlier[start:end]
        return float(self.value @ product[:-1])

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Shapley value of each feature and row; `values` has a row per feature."""
        size = len(self.value)
        # A path asks for at most as many features as it has steps.
        points, weights = np.polynomial.legendre.leggauss(len(self.levels) // 2)
        points, weights = (points + 1) / 2, weights / 2
        # By step, inside its interval or not, and point: the factor of its feature, and what knowing the feature changes.
        known, share = np.array([[0.0], [1.0]]), np.append(self.share, 1.0)[:, None, None]
        factor = points * known + (1 - points) * share
        change = (known - share) / factor
        # A row is inside neither the step's interval nor the one before, inside the one before only, or inside both.
        now, before = [0, 0, 1], [0, 1, 1]
        ratio = (factor[:-1, now] / factor[self.last][:, before]).reshape(-1, len(points))
        change = ((change[:-1, now] - change[self.last][:, before]) * weights).reshape(-1, len(points))
        by_feature = (self.feature == np.arange(len(values))[:, None]).astype(float)
        found, width = np.zeros(values.shape), max(1, BLOCK // size)
        for first in range(0, values.shape[1], width):
            asked = values[:, first : first + width][self.feature]
            inside = np.ones((size + 1, asked.shape[1]), np.int64)
            inside[:-1] = (asked > self.low[:, None]) & (asked <= self.high[:, None])
            case = inside[:-1] + inside[self.last] + 3 * np.arange(size)[:, None]
            # The spare last place stands for the root, the parent numbered -1.
            total = np.ones((size + 1, asked.shape[1], len(points)))
            for start, end in pairwise(self.levels):
                total[start:end] = total[self.parent[start:end]] * ratio.take(case[start:end], axis=0)
            total[:-1] *= self.value[:, None, None]
            for start, end in reversed(list(pairwise(self.levels))):
                # Steps with the same parent stand together.
                above = self.parent[start:end]
                firsts = np.flatnonzero(np.diff(above, prepend=-2))
                total[above[firsts]] += np.add.reduceat(total[start:end], firsts, axis=0)
            found[:, first : first + width] = by_feature @ np.einsum("srp,srp->sr", total[:-1], change.take(case, axis=0))
        return found


def explain(rows: DataFrame, leaves: DataFrame, key: str = "txn_id", features: Sequence[str] = spec.FEATURES) -> DataFrame:
    """One row per row and feature: value, base_value, contribution and rank (highest contribution first).

    `rows` has `key`, the features and ``fraud_probability``. Every task gets all leaves. Their
    number is bounded by the forest's trees and depth, whatever the size of the data.
    """
    paths = [Paths(steps) for _, steps in leaves.toArrow().to_pandas().groupby("tree")]
    base, shared, names = float(sum(p.base() for p in paths)), rows.sparkSession.sparkContext.broadcast(paths), list(features)

    def contribute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch[names].to_numpy(dtype=float)
            found = sum((p.contributions(values.T) for p in shared.value), np.zeros(values.T.shape)).T
            yield pd.DataFrame({key: batch[key], "fraud_probability": batch["fraud_probability"], "_values": list(values), "_found": list(found)})

    kind = rows.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, fraud_probability double, _values array<double>, _found array<double>"
    found = rows.select(key, "fraud_probability", *names).mapInPandas(contribute, schema)
    # Sorted within its row: no shuffle. Equal contributions stay in feature order.
    places = F.transform("_found", lambda c, i: F.struct((-c).alias("less"), i.alias("place")))
    ranked = found.select("*", F.posexplode(F.array_sort(places)).alias("_rank", "_at"))
    place = F.col("_at.place")
    return ranked.select(
        key, F.get(F.array(*map(F.lit, names)), place).alias("feature"), F.get("_values", place).alias("value"), "fraud_probability",
        F.lit(base).alias("base_value"), F.get("_found", place).alias("contribution"), (F.col("_rank") + 1).alias("rank"),
    )
