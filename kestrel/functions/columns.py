"""Column expressions shared by the operators. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel import spec

INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, finite double; never null."""
    return F.coalesce(~F.isnan(c) & (F.abs(c) != F.lit(INF)), F.lit(False))


def is_missing(c: Column) -> Column:
    """Null or NaN; never null."""
    return c.isNull() | F.coalesce(F.isnan(c), F.lit(False))


def is_infinite(c: Column) -> Column:
    """Plus or minus infinity; never null."""
    return F.coalesce(F.abs(c) == F.lit(INF), F.lit(False))


def label_ok(c: Column) -> Column:
    """The label is 0 or 1; never null."""
    return F.coalesce(c.isin(0, 1), F.lit(False))


def trainable(features: Sequence[str] = spec.FEATURES, label: str | None = spec.LABEL) -> Column:
    """A row can be trained on: every feature finite, Amount not negative, label 0 or 1."""
    # Times 0, a finite number is 0 and any other is NaN: one short sum instead of a test per feature.
    zero = F.lit(0.0)
    for f in features:
        zero = zero + F.col(f).cast("double") * F.lit(0.0)
    cond = F.coalesce(zero == 0, F.lit(False))
    if spec.AMOUNT in features:
        cond = cond & (F.col(spec.AMOUNT) >= 0)
    if label is not None:
        cond = cond & label_ok(F.col(label))
    return cond


def first_fault(features: Sequence[str] = spec.FEATURES, label: str | None = spec.LABEL) -> tuple[Column, Column]:
    """The first reason a labelled row cannot be trained on, and the column that causes it.

    Reasons in order: null (a feature or the label is null or NaN), non_finite,
    negative_amount, bad_label. Both columns are null for a good row. Without a
    label, only the features count.
    """
    columns = list(features) + ([] if label is None else [label])
    unlabelled = F.lit(False) if label is None else ~label_ok(F.col(label))
    reason = (
        F.when(_any(is_missing(F.col(c)) for c in columns), F.lit("null"))
        .when(_any(is_infinite(F.col(c)) for c in features), F.lit("non_finite"))
        .when(F.col(spec.AMOUNT) < 0, F.lit("negative_amount"))
        .when(unlabelled, F.lit("bad_label"))
    )
    null_col = _first_match([(is_missing(F.col(c)), c) for c in columns])
    inf_col = _first_match([(is_infinite(F.col(c)), c) for c in features])
    column = (
        F.when(reason == "null", null_col)
        .when(reason == "non_finite", inf_col)
        .when(reason == "negative_amount", F.lit(spec.AMOUNT))
        .when(reason == "bad_label", F.lit(label))
    )
    return reason, column


def _any(conds) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def _first_match(pairs: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, name in pairs:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0 (never raises under ANSI mode)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def drift_score(current_mean: Column, reference_mean: Column, reference_std: Column) -> Column:
    """|current − reference| in baseline deviations; null when the deviation is null."""
    floor = F.greatest(reference_std, F.lit(spec.DRIFT_STD_FLOOR))
    return F.when(reference_std.isNull(), F.lit(None).cast("double")).otherwise(
        F.abs(current_mean - reference_mean) / floor
    )


def drift_flag(score: Column, limit: float = spec.DRIFT_LIMIT) -> Column:
    """Flag at `limit` deviations or more; null or NaN scores never flag."""
    return F.coalesce(~F.isnan(score) & (score >= F.lit(limit)), F.lit(False))


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("long") * MICROS_PER_HOUR)
