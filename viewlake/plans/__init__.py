"""Queries over the traffic tables: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the tables as ``<name>.parquet``. The DuckDB statement beside a
query states the same result in DuckDB over views named after the tables.
"""
