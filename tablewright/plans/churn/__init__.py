"""Subscriber churn: loading, cleaning and profiling monthly extracts, and decision tree churn models."""
