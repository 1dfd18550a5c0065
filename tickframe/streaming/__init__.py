"""Structured Streaming jobs built from the batch operators.

Every stream reads landed files with an explicit schema, keeps its offsets
and sink commits in a checkpoint, and can be stopped and resumed. The
batch operators are reused unchanged wherever Spark supports them on a
stream; per-key state that Spark's aggregates cannot express (the rolling
impermanent loss, the live rate limiter) uses ``applyInPandasWithState``.
"""
