"""Domain-specific jobs and queries, built from the operators.

Functions that take ``(spark, data_dir)`` are ready-to-run queries over the Parquet source tables in that directory.
Any tables they write go to a temporary warehouse; to keep them, call the underlying job with a warehouse location.
Modules ending in ``_sql`` contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
