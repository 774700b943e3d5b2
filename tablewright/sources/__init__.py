"""Batch and streaming readers for delimited text and Parquet, and Parquet writers."""
