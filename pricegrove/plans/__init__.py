"""Predefined reports. Each takes a SparkSession and ``sf_dir``, the input table directory, and returns a DataFrame.

Reports that run a job write its outputs to a new directory under ``spark.checkpoint.dir``. Where a report can be
expressed in plain SQL, the matching ``_sql`` module provides a DuckDB reference query to validate the result.
"""
