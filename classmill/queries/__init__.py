"""Named analyses and jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Intermediate output is written to the application's scratch directory. Each ``x_sql`` module provides DuckDB SQL
reference implementations of the queries in module ``x``, and the tests compare their results.
"""
