"""Batch jobs. Each takes ``(spark, data_dir)`` and keyword options, and returns a DataFrame."""
