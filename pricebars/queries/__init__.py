"""Predefined queries over a data folder, exposed as functions of ``(spark, data_dir)``.

Queries that write output take an ``output_dir``, which defaults to a new folder under the shared
checkpoint folder. Queries that can be expressed in SQL have an independent DuckDB reference query
alongside them, and the tests compare the two results.
"""
