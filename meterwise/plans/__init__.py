"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write tables also take an ``output_dir``. The ``*_sql`` modules contain equivalent DuckDB
queries, and the tests compare the two sets of results.
"""
