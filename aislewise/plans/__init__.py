"""Ready-to-run jobs over a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also accept an output
directory, ``out``, which defaults to a temporary directory that exists for the lifetime of the application.
Each ``*_sql`` module provides equivalent DuckDB queries that the tests use as a reference.
"""
