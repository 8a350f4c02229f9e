"""The distributed Newton fit against a plain one on the same made-up rows."""

import numpy as np
import pytest

from kestrel.operators import newton


@pytest.mark.parametrize("partitions", [1, 5])
def test_fit_equals_a_plain_fit(spark, partitions):
    random = np.random.default_rng(4)
    x = random.normal(size=(500, 4)) * [1, 5, 0.1, 1]
    y = (random.random(500) < 1 / (1 + np.exp(-x @ [1, -0.5, 8, 0] + 2))).astype(float)
    w = random.random(500) + 0.5
    penalty = np.diag([1.0, 1, 1, 1, 0]) + 0.3
    rows = spark.createDataFrame(np.column_stack([x, y, w]).tolist(), "a double, b double, c double, d double, y double, w double")

    def design(batch):
        values = np.column_stack([np.asarray(column) for column in batch.columns])
        return values[:, :4], values[:, 4], values[:, 5]

    got = newton.fit_logistic(rows.repartition(partitions), design, 4, penalty)
    full = np.column_stack([x, np.ones(500)])
    slope = full.T @ (w * (1 / (1 + np.exp(-full @ got)) - y)) + penalty @ got
    assert np.abs(slope).max() < 1e-7
