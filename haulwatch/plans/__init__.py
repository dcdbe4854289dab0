"""Predefined queries over a directory of fleet tables.

Each query takes ``(spark, tables_dir)`` and returns a DataFrame. Queries that write output use
a new directory under ``spark.checkpoint.dir``; to write somewhere else, call the job in
:mod:`haulwatch.jobs` or :mod:`haulwatch.streaming` directly.

Each module has a companion ``_sql`` module with a reference implementation in plain DuckDB SQL,
which is not designed to scale. The tests compare the results of the two.
"""
