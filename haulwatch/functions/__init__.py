"""Scalar expressions composed from Spark's built-in functions.

Each helper takes column names or SQL expressions and returns a SQL expression, ready for
``selectExpr``, ``where``, ``F.expr`` or :func:`haulwatch.functions.columns.aliased_columns`. SQL
strings work in both the DataFrame API and ``spark.sql``, and are sent to the JVM in a single call.

The exceptions are ``polyline``, ``warping`` and ``clipping``, which process whole lines in NumPy,
and ``linking``, which processes blocks of GPS fixes in NumPy.
"""
