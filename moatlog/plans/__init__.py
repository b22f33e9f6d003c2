"""Predefined jobs over a data directory, each a function of ``(spark, data_dir)`` that returns a DataFrame.

A plan only passes input tables to the library and names its result columns. Plans that write output take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Plans that can be expressed
in SQL have a DuckDB reference query alongside them in ``<name>.sql``, and the tests compare the two results.
"""
