"""Batch jobs and reports.

Each module defines parameterised DataFrame transformations, followed by entry points that take
``(spark, data_dir)`` and run them on the tables in a data directory. A companion ``*_sql`` module provides
equivalent DuckDB queries, which the tests use as a reference.
"""
