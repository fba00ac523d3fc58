"""Batch jobs. Each takes ``(spark, data_dir)`` and keyword options, and returns its result as a DataFrame."""
