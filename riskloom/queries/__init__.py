"""Spark jobs, organised into one module per subject area.

Each job is a function that takes ``(spark, data_dir)`` and reads a directory of card-account tables. Its
transformations are defined directly above it and accept DataFrames from any source.

Jobs that write files also take ``out``, which defaults to a new subdirectory of the session's shared
directory. Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding job module.
"""
