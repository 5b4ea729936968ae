"""Predefined queries over a directory of Parquet tables.

Every query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. A query module's
companion ``*_sql`` module defines the equivalent DuckDB SQL, which the tests use as a reference.
"""
