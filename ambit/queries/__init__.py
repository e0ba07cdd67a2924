"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Each constant ending in ``_SQL`` is the DuckDB reference SQL for the query above it. The tests
compare their results; the library itself never runs that SQL.
"""
