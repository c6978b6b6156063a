"""Predefined queries over a directory of landed tables, each a function of ``(spark, data_dir)``.

Queries that run a job do so in a new directory under ``spark.checkpoint.dir`` and return the
job's output. The landed tables are never modified. Each module has a ``*_sql`` companion with
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
