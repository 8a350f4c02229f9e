"""Contributions of features against Shapley values taken from their definition, over all sets of known features."""

from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
import pytest

from kestrel.operators import explanations, forest, training

FEATURES = ["V1", "V2", "V3", "V4"]


def tree_output(tree, row, known, number=0):
    """A tree's fraud share if only the features in `known` are known: else both branches count by their weight."""
    node = tree[number]
    weight = sum(node["impurityStats"])
    if node["leftChild"] < 0:
        return node["impurityStats"][1] / weight
    feature, threshold = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"]
    sides = node["leftChild"], node["rightChild"]
    if feature in known:
        return tree_output(tree, row, known, sides[int(row[feature] > threshold[0])])
    return sum(sum(tree[s]["impurityStats"]) / weight * tree_output(tree, row, known, s) for s in sides)


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(5)
    rows = pd.DataFrame(rng.normal(size=(400, 4)).round(2), columns=FEATURES)
    # V4 is constant, so no tree asks for it.
    rows["V4"] = 1.0
    rows["Class"] = ((rows.V1 + rows.V2 * rows.V3 + rng.normal(size=400) / 4) > 1).astype("int32")
    rows["txn_id"] = np.arange(400)
    return rows


@pytest.mark.parametrize("block", [3, 50_000])
def test_contributions_are_shapley_values(spark, scratch, table, block, monkeypatch):
    monkeypatch.setattr(explanations, "BLOCK", block)
    model = training.fit_forest(spark.createDataFrame(table), FEATURES, num_trees=5, max_depth=5, features_per_split="2")
    model.write().save(f"{scratch}/forest")
    # A feature on the border of a leaf belongs to the lower side.
    saved = spark.read.parquet(f"{scratch}/forest/stages/1_*/data").collect()
    border = next(r.nodeData.split for r in saved if r.nodeData.split.featureIndex == 0).leftCategoriesOrThreshold[0]
    few = table.head(6).copy()
    few.loc[0, "V1"] = border
    scored = training.forest_probability(model, spark.createDataFrame(few), ["txn_id", *FEATURES])
    got = explanations.explain(scored, explanations.forest_leaves(spark, f"{scratch}/forest"), features=FEATURES).toPandas()
    assert len(got) == len(few) * len(FEATURES)

    trees = {}
    for r in saved:
        trees.setdefault(r.treeID, {})[r.nodeData.id] = r.nodeData
    for row_id, rows in got.groupby("txn_id"):
        row = few.loc[row_id, FEATURES].to_numpy(dtype=float)
        output = {
            known: np.mean([tree_output(t, row, known) for t in trees.values()]) for n in range(5) for known in combinations(range(4), n)
        }
        expected = []
        for f in range(4):
            rest = [k for k in output if f not in k]
            share = [factorial(len(k)) * factorial(3 - len(k)) / factorial(4) for k in rest]
            expected.append(sum(s * (output[tuple(sorted((*k, f)))] - output[k]) for s, k in zip(share, rest, strict=True)))
        by_name = rows.set_index("feature").loc[FEATURES]
        np.testing.assert_allclose(by_name["contribution"], expected, atol=1e-12)
        assert (by_name["value"] == row).all() and by_name.loc["V4", "contribution"] == 0
        np.testing.assert_allclose(rows["base_value"], output[()], atol=1e-12)
        np.testing.assert_allclose(rows["fraud_probability"], output[0, 1, 2, 3], atol=1e-12)
        order = sorted(range(4), key=lambda f: (-by_name["contribution"].iloc[f], f))
        assert list(rows.sort_values("rank")["feature"]) == [FEATURES[f] for f in order]


def test_leaves_share_the_steps_of_their_paths(spark, scratch, table):
    training.fit_forest(spark.createDataFrame(table), FEATURES, num_trees=3, max_depth=6, features_per_split="2").write().save(f"{scratch}/forest")
    steps = explanations.forest_leaves(spark, f"{scratch}/forest")
    nodes = forest.stored_nodes(spark, f"{scratch}/forest").filter("positive > 0")
    # One step to each node below the root, however many leaves lie behind it, and no list that grows with the depth.
    assert steps.count() == nodes.count() - 3
    assert not any(kind.startswith("array") for _, kind in steps.dtypes)


def test_no_alerts_and_a_forest_that_never_sees_fraud(spark):
    leaves = spark.createDataFrame([], explanations.LEAF_SCHEMA)
    rows = spark.createDataFrame([(1, 0.0, 2.0)], "txn_id long, fraud_probability double, V1 double")
    got = explanations.explain(rows, leaves, features=["V1"]).collect()
    assert [(r.base_value, r.contribution, r["rank"]) for r in got] == [(0.0, 0.0, 1)]
    assert explanations.explain(rows.limit(0), leaves, features=["V1"]).count() == 0


def test_rows_remember_their_place_in_each_tree(spark, table):
    model = training.fit_forest(spark.createDataFrame(table), FEATURES, num_trees=2, max_depth=2, features_per_split="2")
    assert model.stages[-1].getCacheNodeIds()
