"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Inputs are read-only. A query that writes data uses a new directory under ``spark.checkpoint.dir``
and returns what it wrote. Each module has a companion ``*_sql`` module that defines the expected
results in plain DuckDB SQL, and the tests compare the two.
"""
