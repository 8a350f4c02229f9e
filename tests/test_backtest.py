"""The backtest of retraining against single fits on the same periods."""

import numpy as np
import pandas as pd
import pytest

from kestrel import spec
from kestrel.operators import candidates
from kestrel.plans import training_jobs

WEEK = 7 * 86_400
METRICS = ["tn", "fp", "fn", "tp"]


@pytest.fixture(scope="module")
def table():
    """Five weeks: the first has no fraud, the fourth no rows. Fraud shows in V1, less so each week."""
    rng, parts = np.random.default_rng(8), []
    for week, frauds in ((0, 0), (1, 12), (2, 15), (4, 9)):
        rows = pd.DataFrame({f: rng.normal(size=150) for f in spec.FEATURES})
        rows["Time"] = week * WEEK + np.linspace(0, WEEK - 1, 150)
        rows["Class"] = (np.arange(150) % 150 < frauds).astype("int32")
        rows["V1"] += rows["Class"] * (4 - week / 2)
        parts.append(rows.assign(Amount=rows.Amount.abs(), snapshot=f"week {week}"))
    rows = pd.concat(parts, ignore_index=True)
    return rows.assign(txn_id=np.arange(len(rows)))


def store(spark, rows, folder):
    # Repeated transactions count once, and rows that cannot be trained on do not count.
    faulty = rows.tail(1).assign(txn_id=-1, V3=np.inf)
    spark.createDataFrame(pd.concat([rows, rows.head(3), faulty])).write.parquet(f"{folder}/card_txns.parquet")
    return folder


def test_later_rows_change_no_model(spark, table, scratch):
    options = [candidates.logistic_regression()]
    changed = table.copy()
    changed.loc[changed.Time >= 4 * WEEK, "V1"] = 0.0
    columns = ["tuned_period", "candidate", "threshold", "train_rows"]
    runs = [
        training_jobs.retraining_backtest(spark, store(spark, rows, f"{scratch}/{i}"), options=options).toPandas()
        for i, rows in enumerate((table, changed))
    ]
    assert runs[0][columns].equals(runs[1][columns]) and not runs[0][METRICS].equals(runs[1][METRICS])


def test_nothing_to_tune(spark, table, scratch):
    assert training_jobs.retraining_backtest(spark, store(spark, table[table.Class == 0], scratch)).count() == 0
