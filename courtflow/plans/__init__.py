"""Predefined queries. Each takes ``(spark, data_dir)`` and connects the source tables to operators and jobs."""
