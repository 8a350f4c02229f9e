"""Headed CSV files read into typed labelled rows, matching columns by name.

Every column is read as text (no schema, so nothing binds by position), the
expected columns are selected by their header names, and each is converted
with the same number rules as uploaded lines. Files whose header lacks a
column fail with the names that are missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.sources.uploads import parse_label, parse_number


class MissingColumnsError(ValueError):
    """The file header lacks expected columns."""


def read_labelled_csv(
    spark: SparkSession,
    path: str,
    features: Sequence[str] = spec.FEATURES,
    label: str | None = spec.LABEL,
) -> DataFrame:
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    expected = list(features) + ([label] if label else [])
    missing = [c for c in expected if c not in raw.columns]
    if missing:
        raise MissingColumnsError(f"missing columns: {missing}")
    cols = [parse_number(F.col(f)).alias(f) for f in features]
    if label:
        cols.append(parse_label(F.col(label)).alias(label))
    return raw.select(*cols)
