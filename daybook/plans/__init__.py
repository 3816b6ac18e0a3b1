"""Predefined pipelines that run on a directory of input tables.

A plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame; all other parameters
have defaults. Plans that write tables use a new warehouse in the scratch directory and never modify
their input. Each module has a companion ``_sql`` module with equivalent DuckDB queries, which the
tests use as a reference.
"""
