"""Predefined queries over a directory of Parquet tables.

Every query is a function of ``(spark, sf_dir)`` that returns a DataFrame. Queries that can be
expressed in plain SQL have an equivalent ``*_SQL`` constant in DuckDB's dialect, and the tests
compare the two results.
"""
