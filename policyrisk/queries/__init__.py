"""Entry points for all jobs, each run against a directory containing the four input tables.

A query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also accept
``output``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``sql`` package holds
reference SQL for the queries with exact results, and the tests compare the two implementations.
"""
