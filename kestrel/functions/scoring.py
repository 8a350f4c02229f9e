"""The logistic fraud score as a Spark expression.

    p = 1 / (1 + exp(-(intercept + sum_f weight_f * (x_f - center_f) / scale_f)))

The terms are either constants of one model (compiled into the expression) or
columns of a joined model table (one model per row). A null or NaN feature
gives a null score; infinities follow IEEE arithmetic and a NaN result is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.functions.columns import nan_to_null


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v).cast("double")


def logistic_probability(
    x: Mapping[str, Column],
    intercept,
    weight: Mapping[str, object],
    center: Mapping[str, object],
    scale: Mapping[str, object],
    features: Sequence[str] = spec.FEATURES,
) -> Column:
    z = _as_col(intercept)
    for f in features:
        term = F.try_divide(_as_col(weight[f]) * (x[f] - _as_col(center[f])), _as_col(scale[f]))
        z = z + term
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return nan_to_null(p)


def alert(probability: Column, threshold) -> Column:
    """Class 1 when the probability reaches the threshold (inclusive); null stays null."""
    return (probability >= _as_col(threshold)).cast("int")


@dataclass(frozen=True)
class LogisticTerms:
    """One fitted logistic model: intercept and per-feature center, scale and weight."""

    intercept: float
    center: dict[str, float] = field(default_factory=dict)
    scale: dict[str, float] = field(default_factory=dict)
    weight: dict[str, float] = field(default_factory=dict)

    def probability(self, features: Sequence[str] = spec.FEATURES) -> Column:
        return logistic_probability(
            {f: F.col(f) for f in features}, self.intercept, self.weight, self.center, self.scale, features
        )

    def rows(self, features: Sequence[str] = spec.FEATURES) -> list[tuple]:
        """(term, center, scale, weight) rows, intercept first."""
        def num(v):
            return None if v is None else float(v)

        out = [("intercept", None, None, num(self.intercept))]
        out += [(f, num(self.center[f]), num(self.scale[f]), num(self.weight[f])) for f in features]
        return out


# Column names of a model table with one model per row.
def weight_col(f: str) -> str:
    return f"_w_{f}"


def center_col(f: str) -> str:
    return f"_c_{f}"


def scale_col(f: str) -> str:
    return f"_s_{f}"


INTERCEPT_COL = "_intercept"


def joined_probability(features: Sequence[str] = spec.FEATURES) -> Column:
    """Score with the model columns of a joined model table."""
    return logistic_probability(
        {f: F.col(f) for f in features},
        F.col(INTERCEPT_COL),
        {f: F.col(weight_col(f)) for f in features},
        {f: F.col(center_col(f)) for f in features},
        {f: F.col(scale_col(f)) for f in features},
        features,
    )
