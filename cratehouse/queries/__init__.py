"""Predefined queries over a folder of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use their own scratch
lakehouse. Where the result can be expressed in plain SQL, a constant ending in ``_SQL`` next to the query holds a
reference implementation. It targets DuckDB, with the input tables as views, and the tests compare the two results.
"""
