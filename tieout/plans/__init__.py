"""Predefined jobs that run the operators on a directory of named Parquet tables.

Each job is a function ``(spark, data_dir) -> DataFrame``. Jobs that write files also take ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``. A ``.sql`` file named after a job holds an equivalent
DuckDB query, not optimized for scale, which the tests use as the reference implementation.
"""
