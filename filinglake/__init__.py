"""Load, model, validate and analyse companies' quarterly financial statements on Spark."""

__version__ = "0.1.0"
