"""Logistic regression by Newton's method, with its sums taken where the rows are.

Each pass over the data adds up gradient and curvature per partition. Partial
matrices are then added row by row in a second stage, so that the driver receives one
matrix whatever the number of partitions. About ten passes reach full precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Columns of one batch of rows: features, labels (0 or 1) and weights.
Design = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def summed(df: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray], rows: int, columns: int) -> np.ndarray:
    """The sum over all partitions of the matrix (rows x columns) that `partial` makes of each."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = partial(batches)
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(rows), pa.int32()), "part": [row.tobytes() for row in total]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch["i"].to_pylist(), batch["part"].to_pylist(), strict=True):
                sums[i] = sums.get(i, 0) + np.frombuffer(part)
        yield pa.RecordBatch.from_pydict({"i": pa.array(sums, pa.int32()), "part": pa.array([row.tobytes() for row in sums.values()], pa.binary())})

    found = df.mapInArrow(work, "i int, part binary").repartition("i").mapInArrow(add, "i int, part binary").collect()
    out = np.zeros((rows, columns))
    for row in found:
        out[row.i] = np.frombuffer(row.part)
    return out


def fit_logistic(
    rows: DataFrame, design: Design, width: int, penalty: np.ndarray, iterations: int = 50, tolerance: float = 1e-9
) -> np.ndarray:
    """Weights of `width` features and, last, the intercept.

    They minimise the weighted log-loss plus half the quadratic form of `penalty`, a
    square matrix over features and intercept. `rows` is read once per pass: cache or
    store it.
    """
    n = width + 1

    def passed(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros((n + 2, n))
            for batch in batches:
                x, y, w = design(batch)
                x = np.column_stack([x, np.ones(len(x))])
                score = x @ weights
                chance = 1 / (1 + np.exp(-np.clip(score, -700, 700)))
                total[:n] += (x * (w * chance * (1 - chance))[:, None]).T @ x
                total[n] += x.T @ (w * (chance - y))
                total[n + 1, 0] += w @ (np.logaddexp(0, score) - y * score)
            return total

        total = summed(rows, partial, n + 2, n)
        return total[n + 1, 0] + weights @ penalty @ weights / 2, total[n] + penalty @ weights, total[:n] + penalty

    weights = np.zeros(n)
    loss, slope, curve = passed(weights)
    for _ in range(iterations):
        step = np.linalg.lstsq(curve, slope, rcond=None)[0]
        if np.abs(step).max() < tolerance:
            break
        new = passed(weights - step)
        while not new[0] <= loss + 1e-9 * abs(loss) and np.abs(step).max() >= tolerance:
            step = step / 2
            new = passed(weights - step)
        weights = weights - step
        loss, slope, curve = new
    return weights
