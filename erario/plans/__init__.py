"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write tables take an ``output_root``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference queries that the tests use
to verify the results of its sibling module.
"""
