"""Column-level building blocks: validity tests, scores, JSON typing and bucketing."""
