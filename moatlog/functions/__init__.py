"""Spark SQL expression builders that take and return SQL strings.

A normalised event has a few hundred fields. Building them from ``Column`` objects costs one JVM call
per expression node, which adds seconds to every plan; a SQL string needs only one call per column.
Use the results with ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``.

Every expression returns null for malformed input instead of failing, with or without ANSI mode, and
none depends on the session time zone.
"""
