"""End-to-end jobs over a directory of input tables.

Every job is a function that takes ``(spark, data_dir)`` plus keyword parameters and returns its result.
Jobs that write output also take ``out_dir``: reuse it to resume a stream or update existing tables,
or omit it to create a new directory under ``spark.checkpoint.dir``.

A ``.sql`` file named after a job is its reference query in plain DuckDB SQL. The tests check that the results match.
"""
