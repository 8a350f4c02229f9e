"""Fixed vocabulary of the scoring engine: feature names, gates, grids and bounds.

Everything here is a plain value shared by several operators. Operators take
these as defaults and accept overrides as parameters.
"""

from __future__ import annotations

# The 30 model features, in the order models and messages use them.
FEATURES: list[str] = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]
LABEL = "Class"
AMOUNT = "Amount"
# Expected columns of a labelled table: the features, then the label.
LABELLED_COLUMNS: list[str] = FEATURES + [LABEL]

# Features whose mean and deviation a drift baseline records, in report order.
BASELINE_FEATURES: list[str] = ["Amount", "Time", "V1", "V2", "V3", "V4"]

# Promotion gates: a model must catch this share of fraud at this precision.
MIN_RECALL = 0.8
MIN_PRECISION = 0.2

# Candidate alert thresholds: 181 points from 0.05 to 0.95.
GRID_MINIMUM = 0.05
GRID_MAXIMUM = 0.95
GRID_STEPS = 181

# Split shares and seed.
TEST_SHARE = 0.2
VALIDATION_SHARE = 0.2
SEED = 42

# Drift monitor: window of recent rows, recomputed every `interval` rows,
# flagged at this many baseline standard deviations.
DRIFT_WINDOW = 500
DRIFT_INTERVAL = 100
DRIFT_LIMIT = 3.0
DRIFT_STD_FLOOR = 1e-9

# Histogram bucket upper bounds of the scoring service (a final +inf is added).
PROBABILITY_BOUNDS: list[float] = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
# Default latency bucket bounds of the common metrics client library, in seconds.
LATENCY_BOUNDS: list[float] = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]

# Candidate model names in declaration order (order breaks full ties).
LOGISTIC = "logistic_regression"
FOREST = "random_forest"
CANDIDATES: list[str] = [LOGISTIC, FOREST]

# Default hyper-parameters of the two candidates.
LOGISTIC_PARAMS = {"C": 1.0, "class_weight": "balanced", "max_iter": 1000, "solver": "lbfgs"}
FOREST_PARAMS = {"n_estimators": 200, "max_depth": 12, "class_weight": "balanced", "max_features": 5}

# Request statuses of the scoring service.
SUCCESS = "success"
VALIDATION_ERROR = "validation_error"
MODEL_MISSING = "model_missing"
ERROR = "error"
PREDICT_ENDPOINT = "/predict"

# Dead-letter reason of the stream scorer.
SCHEMA_FAILED = "schema_validation_failed"


def threshold_grid(
    minimum: float = GRID_MINIMUM, maximum: float = GRID_MAXIMUM, steps: int = GRID_STEPS
) -> list[float]:
    """Evenly spaced thresholds computed in doubles, the last one exactly `maximum`."""
    if steps < 2:
        return [minimum]
    step = (maximum - minimum) / (steps - 1)
    return [i * step + minimum for i in range(steps - 1)] + [maximum]
