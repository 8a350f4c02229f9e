"""The forest's trees: what they hold, and what they must not depend on."""

import numpy as np
import pandas as pd
import pytest

from kestrel.operators import forest, training

FEATURES = ["V1", "V2", "V3"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(3)
    rows = pd.DataFrame(rng.normal(size=(600, 3)), columns=FEATURES)
    rows["Class"] = ((rows.V1 - rows.V2 + rng.normal(size=600) / 3) > 1.5).astype("int32")
    return rows.assign(txn_id=np.arange(600))


def test_order_and_partitions_of_rows_change_no_score(spark, table):
    scores = []
    for rows in (spark.createDataFrame(table).coalesce(1), spark.createDataFrame(table.sample(frac=1, random_state=1)).repartition(7)):
        model = training.fit_forest(rows, FEATURES, num_trees=6, max_depth=5, features_per_split="2")
        scored = training.forest_probability(model, spark.createDataFrame(table), ["txn_id"]).toPandas()
        scores.append(scored.set_index("txn_id").sort_index().fraud_probability)
    assert scores[0].equals(scores[1]) and scores[0][table.Class == 1].mean() > 0.8 > 0.2 > scores[0][table.Class == 0].mean()


def test_nodes_hold_the_drawn_rows_that_reach_them(spark, table, monkeypatch):
    rows, counts = spark.createDataFrame(table), table.Class.value_counts().to_dict()
    # Every row is drawn once, so that the counts can be taken from the table.
    monkeypatch.setattr(forest, "DRAWS", np.ones(1 << 16, np.uint8))
    monkeypatch.setattr(forest, "_drawn", lambda block, trees, seed, f=forest._drawn, d=forest.DRAWS: f(block, trees, seed, d))
    grown = []
    for room in (forest.NODES, 1):
        monkeypatch.setattr(forest, "NODES", room)
        nodes = forest.grow(rows, FEATURES, "Class", counts, {0: 1.0, 1: 3.0}, num_trees=3, max_depth=4, tries=3, seed=1).to_pandas()
        grown.append(nodes.sort_values(["tree", "id"], ignore_index=True))
    # One tree at a time or all together: the same trees.
    assert grown[0].equals(grown[1])
    for _, tree in grown[0].groupby("tree"):
        reached, tree = {0: table}, tree.set_index("id")
        for node in tree.itertuples():
            here = reached[node.Index]
            assert [node.negatives, node.positives] == [(here.Class == 0).sum(), (here.Class == 1).sum()]
            if node.left >= 0:
                low = here[FEATURES[node.feature]] <= node.threshold
                reached |= {node.left: here[low], node.right: here[~low]}
        assert len(reached) == len(tree) > 7


def test_scores_are_those_of_the_mllib_model(spark, table):
    rows = spark.createDataFrame(table)
    model = training.fit_forest(rows, FEATURES, num_trees=7, max_depth=6, features_per_split="2")
    scored = training.forest_probability(model, rows.repartition(5), ["txn_id", "V1"])
    # No row goes through the model's own transform, which walks all trees once per row.
    assert "UDF" not in scored._jdf.queryExecution().toString().replace("mapInArrow", "")
    own = model.transform(rows).select("txn_id", "probability").toPandas().set_index("txn_id").sort_index()
    found = scored.toPandas().set_index("txn_id").sort_index()
    assert found.V1.equals(table.set_index("txn_id").V1)
    np.testing.assert_allclose(found.fraud_probability, [p[1] for p in own.probability], atol=1e-12)


def test_rows_without_a_feature_are_not_scored(spark, table):
    model = training.fit_forest(spark.createDataFrame(table), FEATURES, num_trees=2, max_depth=2)
    lacking = spark.createDataFrame([(1, 0.5, None, 0.5)], "txn_id long, V1 double, V2 double, V3 double")
    with pytest.raises(Exception, match="lacks a feature"):
        training.forest_probability(model, lacking, ["txn_id"]).collect()


def test_rows_of_one_file_are_spread_over_all_cores(spark):
    rows = spark.range(40_000).coalesce(1).selectExpr("double(id) AS V1", "id % 9 = 0 AS _positive", "id AS _draw")
    blocks = forest._blocks(rows, ["V1"], [np.array([9_999.0, 19_999.0])], 40_000)
    sizes = [size for size in blocks.mapPartitions(lambda part: [sum(len(block.positive) for block in part)]).collect() if size]
    assert len(sizes) == 4 and set(sizes) == {10_000}
    bins = np.concatenate(blocks.map(lambda block: block.bins).collect())
    assert np.bincount(bins).tolist() == [10_000, 10_000, 20_000]
