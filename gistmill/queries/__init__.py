"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL; the tests compare their results.
Queries that write output do so under the shared scratch directory, then read it back and return it.
"""
