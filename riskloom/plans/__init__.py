"""Batch jobs that run on a directory of tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules define equivalent DuckDB reference queries, which the tests use to verify the jobs.
"""
