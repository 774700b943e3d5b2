"""Tabular analytics, model training and stream scoring on Apache Spark."""

__version__ = "0.2.0"
