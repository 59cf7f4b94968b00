"""Predefined queries that run every job and report against a directory of Parquet tables.

Each query is a function ``(spark, data_dir) -> DataFrame``; :mod:`orderloom.queries.dataset`
describes the directory. The input is never modified: jobs write to a new lake and warehouse in the
shared scratch directory. Each module has a companion ``<module>_sql.py`` with equivalent DuckDB
SQL, which the tests use as a reference.
"""
