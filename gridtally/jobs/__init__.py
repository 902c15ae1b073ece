"""Runnable jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

A job that also takes ``out_dir`` writes its result to ``<out_dir>/<job>/result``, alongside its reports and a
``quarantine`` table of rejected input, and returns the result read back from storage. The others are query-only
jobs that write nothing.

The ``*_sql`` modules contain equivalent DuckDB SQL queries, which the tests use as reference implementations.
"""
