"""Data checks on labelled transactions.

All checks run in one scan as a single aggregate of conditional counts; a
per-snapshot report groups the same counts by snapshot. The quarantine splits
rows into trainable ones and rejected ones with their first fault.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel import spec
from kestrel.functions.columns import first_fault, is_infinite, is_missing, trainable

CHECKS = ["missing_columns", "nulls", "non_numeric", "non_finite", "negative_amount", "bad_label"]


class DatasetValidationError(ValueError):
    """Raised with the name of the first failed check."""

    def __init__(self, check: str, count: int):
        super().__init__(f"dataset check failed: {check} ({count})")
        self.check = check
        self.count = count


def project_features(df: DataFrame, features: Sequence[str] = spec.FEATURES, label: str = spec.LABEL) -> DataFrame:
    """The features in model order and the label as an int; other columns are dropped."""
    return df.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("int").alias(label))


def trainable_rows(
    df: DataFrame, key: str = "txn_id", features: Sequence[str] = spec.FEATURES, label: str = spec.LABEL
) -> DataFrame:
    """Rows that pass every row check, each key once (repeated keys are equal rows)."""
    return df.filter(trainable(features, label)).dropDuplicates([key])


def _any(conds):
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def _row_checks(features: Sequence[str], label: str | None, present: set[str], others: Sequence[str] = ()) -> dict[str, F.Column]:
    """Per-row predicates of checks 2, 4, 5 and 6 over the columns that exist; `others` are those of other types."""
    cols = [c for c in [*features, label] if c in present]
    feats = [c for c in features if c in present]
    return {
        "nulls": _any([*(is_missing(F.col(c)) for c in cols), *(F.col(c).isNull() for c in others)]),
        "non_finite": _any(is_infinite(F.col(c).cast("double")) for c in feats),
        "negative_amount": F.coalesce(F.col(spec.AMOUNT) < 0, F.lit(False)) if spec.AMOUNT in present else F.lit(False),
        # Truncated toward zero, a label is 0 or 1 exactly when -1 < label < 2.
        "bad_label": (
            F.col(label).isNotNull()
            & ~F.coalesce(F.isnan(F.col(label).cast("double")), F.lit(False))
            & ~((F.col(label).cast("double") > -1) & (F.col(label).cast("double") < 2))
        )
        if label in present
        else F.lit(False),
    }


def validate_dataset(
    spark: SparkSession,
    df: DataFrame,
    features: Sequence[str] = spec.FEATURES,
    label: str | None = spec.LABEL,
    report_only: bool = False,
) -> DataFrame:
    """Six ordered checks with their counts; raise on the first failure unless report_only.

    Without a label (None), as in data to be scored, only the features are checked.

    1 missing_columns, 2 nulls, 3 non_numeric, 4 non_finite, 5 negative_amount,
    6 bad_label. Counts of checks 2, 4, 5, 6 are rows, computed in one scan.
    """
    expected = list(features) + ([] if label is None else [label])
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in expected if c not in fields]
    non_numeric = [c for c in expected if c in fields and not isinstance(fields[c], T.NumericType)]
    present = {c for c in expected if c in fields and c not in non_numeric}
    preds = _row_checks(features, label, present, non_numeric)
    agg = df.agg(*[F.count_if(preds[name]).alias(name) for name in ["nulls", "non_finite", "negative_amount", "bad_label"]])
    counts = agg.first().asDict()
    values = [
        len(missing),
        counts["nulls"],
        len(non_numeric),
        counts["non_finite"],
        counts["negative_amount"],
        counts["bad_label"],
    ]
    first = next((i for i, v in enumerate(values) if v > 0), None)
    rows = [(i + 1, CHECKS[i], int(v), v > 0, i == first) for i, v in enumerate(values)]
    report = spark.createDataFrame(
        rows, "check_no int, check string, count bigint, failed boolean, first_failure boolean"
    )
    if first is not None and not report_only:
        raise DatasetValidationError(CHECKS[first], int(values[first]))
    return report


def validate_by_snapshot(
    df: DataFrame, group: str = "snapshot", features: Sequence[str] = spec.FEATURES, label: str = spec.LABEL
) -> DataFrame:
    """Row-level checks per snapshot, all rows counted, repeats included."""
    preds = _row_checks(features, label, set(df.columns))
    names = ["nulls", "non_finite", "negative_amount", "bad_label"]
    out = df.groupBy(group).agg(
        F.count("*").alias("rows"),
        *[F.count_if(preds[n]).alias(f"{n}_rows" if n != "nulls" else "null_rows") for n in names],
    )
    cols = {"nulls": "null_rows", "non_finite": "non_finite_rows", "negative_amount": "negative_amount_rows", "bad_label": "bad_label_rows"}
    first = None
    for n in names:
        cond = F.col(cols[n]) > 0
        first = F.when(cond, F.lit(n)) if first is None else first.when(cond, F.lit(n))
    return out.select(
        group,
        "rows",
        "null_rows",
        "non_finite_rows",
        "negative_amount_rows",
        "bad_label_rows",
        first.alias("first_failure"),
        first.isNull().alias("passes"),
    )


def quarantine(
    df: DataFrame, key: str = "txn_id", features: Sequence[str] = spec.FEATURES, label: str | None = spec.LABEL
) -> tuple[DataFrame, DataFrame]:
    """(usable rows, rejected rows with reason and column), each key once; without a label (None), any or none will do."""
    usable, (reason, column) = trainable(features, label), first_fault(features, label)
    good = df.filter(usable).dropDuplicates([key])
    # Only the few rejected rows are searched for their first fault.
    bad = df.filter(~usable).dropDuplicates([key]).withColumn("reason", reason).withColumn("column", column)
    return good, bad


def row_quarantine(df: DataFrame, key: str = "txn_id") -> DataFrame:
    """One row per rejected key: its snapshot, first fault and the column causing it."""
    _, bad = quarantine(df, key)
    return bad.select(key, "snapshot", "reason", "column")


def write_quarantine(df: DataFrame, trainable_path: str, rejected_path: str, key: str = "txn_id") -> None:
    """Write trainable rows and rejected rows (with reason) as two outputs."""
    good, bad = quarantine(df, key)
    good.write.mode("errorifexists").parquet(trainable_path)
    bad.write.mode("errorifexists").parquet(rejected_path)


def dataset_summary(df: DataFrame, group: str = "snapshot", key: str = "txn_id", label: str = spec.LABEL) -> DataFrame:
    """Rows, fraud rows and distinct keys per snapshot plus a total row (snapshot null).

    Repeated keys are copies of one row, so a key lives in one snapshot and the
    total's distinct count is the sum of the snapshots' counts: one aggregation
    over the data, and the total is summed from its small result.
    """
    per = df.groupBy(group).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(label) == 1).alias("fraud_rows"),
        F.countDistinct(key).alias("distinct_txns"),
    )
    total = per.agg(
        F.lit(None).cast("string").alias(group),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("fraud_rows"), F.lit(0)).cast("long").alias("fraud_rows"),
        F.coalesce(F.sum("distinct_txns"), F.lit(0)).cast("long").alias("distinct_txns"),
    )
    return per.unionByName(total)
