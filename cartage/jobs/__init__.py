"""Predefined jobs that run on a directory of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs are thin wrappers that pass the
tables described in :mod:`cartage.jobs.tables` to operators. Where a job can be expressed in SQL,
this directory includes a DuckDB reference query, and the tests compare the two results.
"""
