"""Batch jobs and named queries.

A named query is a function of ``(spark, data_dir)`` that reads its tables from one directory and
returns a DataFrame. A job takes its inputs and output locations as arguments. Each ``*_sql``
module holds DuckDB reference queries for the matching PySpark module; tests compare the results.
"""
