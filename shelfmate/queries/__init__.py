"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Where plain SQL can express the
result, a DuckDB reference query is defined alongside it, and the tests compare the two.
"""
