"""DataFrame-in, DataFrame-out operators: validation, splits, training, metrics, drift, monitoring, selection."""
