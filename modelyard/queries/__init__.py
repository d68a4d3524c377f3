"""Predefined reports and pipeline runs over the sample projects' tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Any output is written
to a new store in the session's shared directory. The ``*_sql`` modules define equivalent DuckDB
SQL queries, which the tests use as reference results.
"""
